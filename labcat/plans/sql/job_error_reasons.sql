-- The first failure rule that holds for each completed or failed job.
WITH j AS (
  SELECT c.*, l.text AS log_text, l.job_id IS NOT NULL AS has_log FROM computations c LEFT JOIN job_logs l USING (job_id)
  WHERE c.state IN ('completed', 'failed')),
r AS (
  SELECT job_id,
    CASE WHEN state = 'failed' THEN 'state_failed'
         WHEN end_status = 'failed' THEN 'end_failed'
         WHEN has_results = false THEN 'no_results'
         WHEN result_names IS NOT NULL AND (len(result_names) = 0 OR list_sort(result_names) = ['output']
              OR list_sort(result_names) = ['nextflow', 'output']) THEN 'bad_results'
         WHEN coalesce(list_contains(result_names, 'output'), false) AND has_log AND contains(log_text, 'Out of memory.') THEN 'out_of_memory'
         WHEN coalesce(list_contains(result_names, 'output'), false) AND has_log AND contains(log_text, 'Traceback (most recent call last)') THEN 'traceback'
         WHEN coalesce(list_contains(result_names, 'output'), false) AND has_log AND contains(log_text, 'Command error:') THEN 'command_error'
         WHEN coalesce(list_contains(result_names, 'output'), false) AND has_log AND contains(lower(log_text), 'sorting')
              AND contains(lower(log_text), 'kilosort') AND contains(lower(log_text), 'n e x t f l o w')
              AND NOT coalesce(list_contains(result_names, 'nwb'), false) THEN 'sorting_no_nwb'
    END AS reason
  FROM j)
SELECT job_id, reason FROM r WHERE reason IS NOT NULL
