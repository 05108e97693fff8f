-- Whether each registry session belongs to the pilot project.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
ro AS (
  SELECT DISTINCT CAST(max(CASE WHEN col = 'mouse_id' THEN value END) AS VARCHAR) AS mouse_id
  FROM norm WHERE sheet = 'all_mice' AND (starts_with(file, 'sheets/training/') OR starts_with(file, 'sheets/training_nsb/'))
  GROUP BY file, row_id)
SELECT session_id,
       CASE WHEN contains(lower(project), 'templeton') THEN true
            WHEN contains(lower(project), 'dynamicrouting') THEN false
            ELSE subject NOT IN (SELECT CAST(mouse_id AS BIGINT) FROM ro WHERE regexp_full_match(mouse_id, '\d+')) END
         AS is_templeton
FROM reg
