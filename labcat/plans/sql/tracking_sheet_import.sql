-- Manifest entries made from the tracking sheet, with probe skips, injection type, day and whether new.
WITH c AS (SELECT * FROM sheet_cells WHERE starts_with(file, 'sheets/tracking/') AND sheet = 'ephys_tracking'),
h AS (
  SELECT file, field, min(col_pos) AS col_pos
  FROM (SELECT file, col_pos,
               CASE regexp_replace(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g')
                 WHEN 'date' THEN 'date' WHEN 'mouse' THEN 'mouse' WHEN 'probes in brain' THEN 'probes'
                 WHEN 'injection substance' THEN 'substance' WHEN 'is perturbation experiment' THEN 'perturbation' END AS field
        FROM c WHERE row_pos = 1)
  WHERE field IS NOT NULL GROUP BY file, field),
r AS (
  SELECT c.file, c.row_pos,
         max(CASE WHEN h.field = 'date' THEN nullif(c.value, '') END) AS date,
         max(CASE WHEN h.field = 'mouse' THEN nullif(c.value, '') END) AS mouse,
         max(CASE WHEN h.field = 'probes' THEN nullif(c.value, '') END) AS probes,
         max(CASE WHEN h.field = 'substance' THEN nullif(c.value, '') END) AS substance,
         max(CASE WHEN h.field = 'perturbation' THEN nullif(c.value, '') END) AS perturbation
  FROM c JOIN h ON h.file = c.file AND h.col_pos = c.col_pos WHERE c.row_pos > 1 GROUP BY c.file, c.row_pos),
d AS (
  SELECT r.*, CAST(count(date) OVER (PARTITION BY mouse ORDER BY file, row_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   AS INTEGER) AS day,
         CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END
           AS session_date
  FROM r),
k AS (
  SELECT file, CAST(row_pos AS INTEGER) AS row_pos, TRY_CAST(mouse AS BIGINT) AS subject, session_date, day,
         '//lab-share/recordings/DynamicRouting/DRpilot_' || mouse || '_' || strftime(session_date, '%Y%m%d') AS source_path,
         CASE WHEN contains(probes, 'A') THEN '' ELSE 'A' END || CASE WHEN contains(probes, 'B') THEN '' ELSE 'B' END
           || CASE WHEN contains(probes, 'C') THEN '' ELSE 'C' END || CASE WHEN contains(probes, 'D') THEN '' ELSE 'D' END
           || CASE WHEN contains(probes, 'E') THEN '' ELSE 'E' END || CASE WHEN contains(probes, 'F') THEN '' ELSE 'F' END
           AS probe_letters_to_skip,
         CASE WHEN contains(lower(substance), 'control') OR contains(lower(substance), 'acsf') THEN 'control'
              WHEN substance IS NOT NULL THEN 'perturbation'
              WHEN perturbation IS NOT NULL THEN 'unknown_type' END AS injection
  FROM d WHERE session_date IS NOT NULL AND regexp_matches(probes, '[A-F]'))
SELECT file, row_pos, subject, session_date, day, source_path, probe_letters_to_skip, injection,
       NOT EXISTS (SELECT 1 FROM manifest_entries m WHERE m.session_type = 'ephys' AND m.project = 'DynamicRouting'
                   AND m.source_path = k.source_path)
       AND row_number() OVER (PARTITION BY source_path ORDER BY file, row_pos) = 1 AS is_new
FROM k
