lg0 AS (
  SELECT l.*,
    nullif(regexp_extract(session_id, '(?:^|\D)(20\d{2}-?\d{2}-?\d{2})(?:\D|$)', 1), '') AS k_date_txt,
    nullif(regexp_extract(
      regexp_replace(session_id,
        '(^|\D)20\d{2}-?\d{2}-?\d{2}(?:[_T ](?:[01]\d|2[0-3])[-:]?[0-5]\d[-:]?[0-5]\d|(\D|$))', ' \2', 'g'),
      '(?:^|\D)(\d{6})(?:\D|$)', 1), '') AS k_subj,
    coalesce(TRY_CAST(nullif(regexp_extract(session_id, '20\d{2}-?\d{2}-?\d{2}_(\d)$', 1), '') AS INTEGER), 0) AS k_idx
  FROM (SELECT DISTINCT ON (queue_pos) * FROM job_ledger) l),
lg AS (
  SELECT lg0.*, CAST(k_subj AS BIGINT) AS k_subject,
         CASE WHEN k_subj IS NOT NULL AND try_strptime(replace(k_date_txt, '-', ''), '%Y%m%d') IS NOT NULL
              THEN k_subj || '_' || strftime(CAST(try_strptime(replace(k_date_txt, '-', ''), '%Y%m%d') AS DATE), '%Y-%m-%d')
                   || CASE WHEN k_idx > 0 THEN '_' || CAST(k_idx AS VARCHAR) ELSE '' END END AS canonical_session_id
  FROM lg0),
refreshed AS (
  SELECT lg.process, lg.session_id, lg.queue_pos, lg.canonical_session_id, lg.k_subject, lg.job AS stored,
         CASE WHEN c.job_id IS NOT NULL THEN c.job_id ELSE lg.job.id END AS job_id,
         CASE WHEN c.job_id IS NOT NULL THEN c.created ELSE lg.job.created END AS created,
         CASE WHEN c.job_id IS NOT NULL THEN c.state ELSE lg.job.state END AS state,
         CASE WHEN c.job_id IS NOT NULL THEN c.end_status ELSE lg.job.end_status END AS end_status
  FROM lg LEFT JOIN computations c ON c.job_id = lg.job.id),
jl AS (SELECT c.*, l.text AS log_text, l.job_id IS NOT NULL AS has_log FROM computations c LEFT JOIN job_logs l USING (job_id)
       WHERE c.state IN ('completed', 'failed')),
errs AS (
  SELECT job_id FROM jl
  WHERE state = 'failed' OR end_status = 'failed' OR has_results = false
     OR (result_names IS NOT NULL AND (len(result_names) = 0 OR list_sort(result_names) = ['output']
         OR list_sort(result_names) = ['nextflow', 'output']))
     OR (coalesce(list_contains(result_names, 'output'), false) AND has_log AND (
           contains(log_text, 'Out of memory.') OR contains(log_text, 'Traceback (most recent call last)')
           OR contains(log_text, 'Command error:')
           OR (contains(lower(log_text), 'sorting') AND contains(lower(log_text), 'kilosort')
               AND contains(lower(log_text), 'n e x t f l o w') AND NOT coalesce(list_contains(result_names, 'nwb'), false))))),
