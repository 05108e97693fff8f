-- Rig, task version and training day from the same day's first training row.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
ro AS (
  SELECT DISTINCT CAST(max(CASE WHEN col = 'mouse_id' THEN value END) AS VARCHAR) AS mouse_id
  FROM norm WHERE sheet = 'all_mice' AND (starts_with(file, 'sheets/training/') OR starts_with(file, 'sheets/training_nsb/'))
  GROUP BY file, row_id),
tp AS (
  SELECT session_id,
         CASE WHEN contains(lower(project), 'templeton') THEN true
              WHEN contains(lower(project), 'dynamicrouting') THEN false
              ELSE subject NOT IN (SELECT CAST(mouse_id AS BIGINT) FROM ro WHERE regexp_full_match(mouse_id, '\d+')) END
           AS is_templeton
  FROM reg),
firsts AS (
  SELECT subject, session_date, arg_min(row_id, (row_id, file)) AS row_id, arg_min_null(rig_name, (row_id, file)) AS rig_name,
         arg_min_null(task_version, (row_id, file)) AS task_version
  FROM training GROUP BY subject, session_date)
SELECT r.session_id, CASE WHEN f.rig_name IS NULL OR f.rig_name = '' THEN 'unknown' ELSE f.rig_name END AS rig,
       CASE WHEN f.task_version IS NULL OR f.task_version = '' THEN 'unknown' ELSE f.task_version END AS task_version,
       CASE WHEN NOT coalesce(tp.is_templeton, false) THEN f.row_id END AS behavior_day
FROM reg r LEFT JOIN firsts f ON f.subject = r.subject AND f.session_date = r.session_date
LEFT JOIN tp ON tp.session_id = r.session_id
