days AS (
  SELECT *, CAST(coalesce(day, rank() OVER (PARTITION BY session_type, project, subject ORDER BY session_date)) AS INTEGER)
              AS experiment_day
  FROM keyed),
man AS (
  SELECT DISTINCT ON (subject, session_date, fidx) subject, session_date, fidx AS idx, project,
         coalesce(contains(session_type, 'ephys'), false) AS is_ephys,
         coalesce(contains(session_type, 'sync') OR contains(session_type, 'ephys'), false) AS is_sync,
         source_path, experiment_day, session_kwargs, notes, issues, 'manifest' AS source
  FROM days ORDER BY subject, session_date, fidx, entry_pos),
tr AS (
  SELECT DISTINCT subject, session_date, CAST(0 AS INTEGER) AS idx, 'DynamicRouting' AS project, false AS is_ephys,
         false AS is_sync, 's3://lab-scratch/behavior-task/Data/' || CAST(subject AS VARCHAR) AS source_path,
         CAST(NULL AS INTEGER) AS experiment_day, CAST(NULL AS VARCHAR) AS session_kwargs, CAST(NULL AS VARCHAR) AS notes,
         CAST([] AS VARCHAR[]) AS issues, 'training' AS source
  FROM training t
  WHERE NOT EXISTS (SELECT 1 FROM man m WHERE m.subject = t.subject AND m.session_date = t.session_date AND m.idx = 0)),
reg AS (
  SELECT r.*, lpad(CAST(subject AS VARCHAR), 6, '0') || '_' || strftime(session_date, '%Y-%m-%d')
           || CASE WHEN idx > 0 THEN '_' || CAST(idx AS VARCHAR) ELSE '' END AS session_id
  FROM (SELECT * FROM man UNION ALL SELECT * FROM tr) r),
