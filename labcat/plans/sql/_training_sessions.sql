cells AS (SELECT DISTINCT ON (file, sheet, row_pos, col_pos) * FROM sheet_cells),
c2 AS (
  SELECT file, lower(regexp_replace(sheet, '^\s+|\s+$', '', 'g')) AS sheet, row_pos, col_pos, value,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed
  FROM cells WHERE file LIKE '%.xlsx'),
hdr AS (
  SELECT file, sheet, col, min(col_pos) AS col_pos
  FROM (SELECT file, sheet, col_pos,
               regexp_replace(regexp_replace(replace(lower(trimmed), 'd''', 'dprime'), '[^\p{L}\p{N}_ -]+', '', 'g'),
                              '[- ]+', '_', 'g') AS col
        FROM c2 WHERE row_pos = 1)
  WHERE col IS NOT NULL AND col <> '' GROUP BY file, sheet, col),
drows AS (SELECT DISTINCT file, sheet, row_pos FROM c2 WHERE row_pos > 1),
norm AS (
  SELECT g.file, g.sheet, CAST(g.row_pos - 1 AS INTEGER) AS row_id, g.col, g.col_pos,
         CASE WHEN c.value IS NULL OR c.trimmed = 'None' THEN '' ELSE c.trimmed END AS value
  FROM (SELECT r.file, r.sheet, r.row_pos, h.col, h.col_pos FROM drows r JOIN hdr h USING (file, sheet)) g
  LEFT JOIN c2 c ON c.file = g.file AND c.sheet = g.sheet AND c.row_pos = g.row_pos AND c.col_pos = g.col_pos),
subj AS (
  SELECT *, starts_with(file, 'sheets/training_nsb/') AS nsb FROM norm
  WHERE (starts_with(file, 'sheets/training/') OR starts_with(file, 'sheets/training_nsb/'))
    AND regexp_full_match(sheet, '\d+')),
startcol AS (
  SELECT file, sheet, arg_min(col, col_pos) AS start_col FROM subj
  WHERE contains(col, 'start') AND (contains(col, 'date') OR contains(col, 'time')) GROUP BY file, sheet),
wide AS (
  SELECT s.file, s.sheet, s.row_id, s.nsb,
         max(CASE WHEN s.col = sc.start_col THEN s.value END) AS start,
         coalesce(max(CASE WHEN s.col = 'rig_name' THEN s.value END), '') AS rig_name,
         coalesce(max(CASE WHEN s.col = 'task_version' THEN s.value END), '') AS task_version,
         max(CASE WHEN s.col = 'ignore' THEN s.value END) AS ign
  FROM subj s LEFT JOIN startcol sc USING (file, sheet) GROUP BY s.file, s.sheet, s.row_id, s.nsb),
nsb_subjects AS (
  SELECT DISTINCT lower(regexp_replace(sheet, '^\s+|\s+$', '', 'g')) AS sheet FROM sheet_cells
  WHERE starts_with(file, 'sheets/training_nsb/')
    AND regexp_full_match(lower(regexp_replace(sheet, '^\s+|\s+$', '', 'g')), '\d+')),
training AS (
  SELECT CAST(sheet AS BIGINT) AS subject, nsb, file, row_id,
         CAST(try_strptime(start, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS start_time,
         CAST(try_strptime(start, '%Y-%m-%d %H:%M:%S') AS DATE) AS session_date, rig_name, task_version
  FROM wide
  WHERE (nsb OR sheet NOT IN (SELECT sheet FROM nsb_subjects))
    AND ign IS DISTINCT FROM '1'
    AND regexp_full_match(start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(start, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
