-- The all_mice roster of both sources; the first row per subject and source, the second source winning.
WITH
-- include: _training_sessions
ro AS (
  SELECT file, row_id, starts_with(file, 'sheets/training_nsb/') AS nsb,
         max(CASE WHEN col = 'mouse_id' THEN value END) AS mouse_id,
         coalesce(max(CASE WHEN col = 'alive' THEN value END), '') AS alive,
         coalesce(max(CASE WHEN col = 'genotype' THEN value END), '') AS genotype,
         coalesce(max(CASE WHEN col = 'sex' THEN value END), '') AS sex,
         coalesce(max(CASE WHEN col = 'trainer' THEN value END), '') AS trainer,
         coalesce(max(CASE WHEN col = 'birthdate' THEN value END), '') AS birthdate
  FROM norm
  WHERE sheet = 'all_mice' AND (starts_with(file, 'sheets/training/') OR starts_with(file, 'sheets/training_nsb/'))
  GROUP BY file, row_id)
SELECT DISTINCT ON (subject) CAST(mouse_id AS BIGINT) AS subject, nsb, alive, genotype, sex, trainer,
       CAST(try_strptime(nullif(birthdate, ''), '%-m/%-d/%Y') AS DATE) AS birthdate
FROM ro WHERE regexp_full_match(mouse_id, '\d+')
ORDER BY subject, nsb DESC, file, row_id
