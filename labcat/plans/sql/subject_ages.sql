-- Age in whole days at the start of each ephys recording.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
ro AS (
  SELECT DISTINCT ON (subject) CAST(mouse_id AS BIGINT) AS subject,
         CAST(try_strptime(nullif(birthdate, ''), '%-m/%-d/%Y') AS DATE) AS birthdate
  FROM (SELECT file, row_id, starts_with(file, 'sheets/training_nsb/') AS nsb,
               max(CASE WHEN col = 'mouse_id' THEN value END) AS mouse_id,
               coalesce(max(CASE WHEN col = 'birthdate' THEN value END), '') AS birthdate
        FROM norm WHERE sheet = 'all_mice' AND (starts_with(file, 'sheets/training/') OR starts_with(file, 'sheets/training_nsb/'))
        GROUP BY file, row_id)
  WHERE regexp_full_match(mouse_id, '\d+') ORDER BY subject, nsb DESC, file, row_id)
SELECT r.session_id, r.subject, (r.session_date + CAST(a.acq_time AS TIME)) AS start, ro.birthdate,
       CAST(round(epoch((r.session_date + CAST(a.acq_time AS TIME)) - CAST(ro.birthdate AS TIMESTAMP)) / 86400.0)
            AS INTEGER) AS age_days
FROM reg r JOIN uix a ON a.subject = r.subject AND a.session_date = r.session_date AND a.idx = r.idx
JOIN ro ON ro.subject = r.subject
WHERE r.is_ephys AND ro.birthdate IS NOT NULL
