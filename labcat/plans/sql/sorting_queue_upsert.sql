-- The sorting queue after queueing every re-sort candidate: in place when listed, else appended by session id.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
-- include: _ledger_keys
base AS (
  SELECT session_id, subject, session_date, idx FROM flags WHERE is_ephys AND is_uploaded
  UNION
  SELECT lpad(CAST(subject AS VARCHAR), 6, '0') || '_' || strftime(session_date, '%Y-%m-%d') || '_1', subject, session_date, 1
  FROM flags WHERE is_ephys AND is_uploaded AND is_surface),
lg_sorted AS (SELECT canonical_session_id, queue_pos, job AS stored FROM lg WHERE process = 'sorting' AND canonical_session_id IS NOT NULL),
latest AS (
  SELECT canonical_session_id, arg_max_null(stored.created, queue_pos) AS job_created
  FROM lg_sorted GROUP BY canonical_session_id),
spick AS (
  SELECT session_id, arg_max(name, (NOT coalesce(is_sorting_error, false), created, asset_id)) AS name FROM sm
  WHERE is_sorted AND sorter = 'kilosort2_5' AND NOT coalesce(is_sorting_analyzer, false) GROUP BY session_id),
r AS (
  SELECT b.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM lg_sorted x WHERE x.canonical_session_id = b.session_id) THEN 'absent'
         WHEN l.job_created >= epoch(TIMESTAMP '2024-03-12 00:00:00') AND l.job_created < epoch(TIMESTAMP '2024-03-20 00:00:00')
           THEN 'bad_job_time'
         WHEN contains(sp.name, 'sorted_')
              AND TRY_CAST(regexp_extract(split_part(sp.name, 'sorted_', -1), '^(\d{4}-\d{2}-\d{2})', 1) AS DATE)
                  BETWEEN DATE '2024-03-12' AND DATE '2024-03-19' THEN 'bad_asset_date'
    END AS reason
  FROM base b LEFT JOIN latest l ON l.canonical_session_id = b.session_id LEFT JOIN spick sp ON sp.session_id = b.session_id),
cand AS (SELECT DISTINCT session_id FROM r WHERE reason IS NOT NULL),
srt AS (SELECT * FROM lg WHERE process = 'sorting'),
kept AS (
  SELECT session_id, queue_pos,
         CASE WHEN canonical_session_id IN (SELECT session_id FROM cand) THEN NULL ELSE job.id END AS job_id,
         CASE WHEN canonical_session_id IN (SELECT session_id FROM cand) THEN NULL ELSE job.state END AS state
  FROM srt),
app AS (
  SELECT session_id,
         CAST((SELECT coalesce(max(queue_pos), 0) FROM srt) + row_number() OVER (ORDER BY session_id) AS BIGINT) AS queue_pos,
         CAST(NULL AS VARCHAR) AS job_id, CAST(NULL AS VARCHAR) AS state
  FROM cand WHERE session_id NOT IN (SELECT canonical_session_id FROM srt WHERE canonical_session_id IS NOT NULL))
SELECT * FROM kept UNION ALL SELECT * FROM app
