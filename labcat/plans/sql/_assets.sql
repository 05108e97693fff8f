ua AS (SELECT DISTINCT ON (asset_id) * FROM data_assets),
up AS (
  SELECT ua.*,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 1) AS platform,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 2) AS subj,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 3) AS d,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 4) AS t,
         coalesce(contains(name, 'ecephys') AND contains(name, 'sorted'), false) AS is_sorted,
         coalesce(custom_metadata['data level'] = 'raw data', false) OR coalesce(list_contains(tags, 'raw'), false) AS raw_mark,
         CASE WHEN source_bucket IS NULL OR source_bucket.bucket IS NULL THEN NULL
              WHEN source_bucket.origin = 'aws' THEN 's3://' || source_bucket.bucket || '/' || coalesce(source_bucket.prefix, '')
              WHEN source_bucket.origin = 'gcp' THEN 'gs://' || source_bucket.bucket || '/' || coalesce(source_bucket.prefix, '')
         END AS source_root
  FROM ua),
uv AS (
  SELECT up.*, (NOT is_sorted) AND raw_mark AS is_raw, CAST(subj AS BIGINT) AS subject,
         TRY_CAST(d AS DATE) AS session_date, replace(t, '-', ':') AS acq_time
  FROM up
  WHERE platform <> '' AND TRY_CAST(d AS DATE) IS NOT NULL AND regexp_matches(t, '^([01]\d|2[0-3])-[0-5]\d-[0-5]\d$')),
uix AS (
  SELECT subject, session_date, acq_time,
         CAST(row_number() OVER (PARTITION BY subject, session_date ORDER BY acq_time) - 1 AS INTEGER) AS idx,
         CASE WHEN bool_or(platform = 'ecephys') THEN 'ecephys' ELSE 'behavior' END || '_' || lpad(CAST(subject AS VARCHAR), 6, '0')
           || '_' || strftime(session_date, '%Y-%m-%d') || '_' || replace(acq_time, ':', '-') AS acquisition_id
  FROM uv GROUP BY subject, session_date, acq_time),
vi AS (SELECT uv.*, uix.idx, uix.acquisition_id FROM uv JOIN uix USING (subject, session_date, acq_time)),
