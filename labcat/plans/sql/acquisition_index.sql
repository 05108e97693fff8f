-- Distinct start times of each subject-day numbered from 0, over assets whose names begin with an acquisition.
WITH a AS (SELECT DISTINCT asset_id, name FROM data_assets),
p AS (
  SELECT asset_id,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 1) AS platform,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 2) AS subj,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 3) AS d,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 4) AS t
  FROM a),
v AS (
  SELECT asset_id, platform, CAST(subj AS BIGINT) AS subject, TRY_CAST(d AS DATE) AS session_date,
         replace(t, '-', ':') AS acq_time
  FROM p
  WHERE platform <> '' AND TRY_CAST(d AS DATE) IS NOT NULL
    AND regexp_matches(t, '^([01]\d|2[0-3])-[0-5]\d-[0-5]\d$'))
SELECT subject, session_date, acq_time,
       CAST(row_number() OVER (PARTITION BY subject, session_date ORDER BY acq_time) - 1 AS INTEGER) AS idx,
       CASE WHEN bool_or(platform = 'ecephys') THEN 'ecephys' ELSE 'behavior' END || '_' || lpad(CAST(subject AS VARCHAR), 6, '0')
         || '_' || strftime(session_date, '%Y-%m-%d') || '_' || replace(acq_time, ':', '-') AS acquisition_id,
       count(DISTINCT asset_id) AS n_assets
FROM v
GROUP BY subject, session_date, acq_time
