-- Every asset keyed by acquisition and index, with its kind and a reason when the name does not parse.
WITH a AS (SELECT DISTINCT ON (asset_id) * FROM data_assets),
p AS (
  SELECT a.*,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 0) AS lead,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 1) AS platform,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 2) AS subj,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 3) AS d,
         regexp_extract(name, '^(ecephys|behavior)_(\d{6})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})', 4) AS t
  FROM a),
k AS (
  SELECT p.*,
         CASE WHEN lead <> '' AND TRY_CAST(d AS DATE) IS NOT NULL AND regexp_matches(t, '^([01]\d|2[0-3])-[0-5]\d-[0-5]\d$')
              THEN true ELSE false END AS parsed,
         coalesce(contains(name, 'ecephys') AND contains(name, 'sorted'), false) AS is_sorted,
         coalesce(custom_metadata['data level'] = 'raw data', false) OR coalesce(list_contains(tags, 'raw'), false) AS raw_mark
  FROM p),
v AS (
  SELECT k.*, CAST(subj AS BIGINT) AS subject, TRY_CAST(d AS DATE) AS session_date, replace(t, '-', ':') AS acq_time,
         (NOT is_sorted) AND raw_mark AS is_raw
  FROM k WHERE parsed),
ix AS (
  SELECT subject, session_date, acq_time,
         CAST(row_number() OVER (PARTITION BY subject, session_date ORDER BY acq_time) - 1 AS INTEGER) AS idx,
         CASE WHEN bool_or(platform = 'ecephys') THEN 'ecephys' ELSE 'behavior' END || '_' || lpad(CAST(subject AS VARCHAR), 6, '0')
           || '_' || strftime(session_date, '%Y-%m-%d') || '_' || replace(acq_time, ':', '-') AS acquisition_id
  FROM v GROUP BY subject, session_date, acq_time)
SELECT k.asset_id, k.name, CASE WHEN k.parsed THEN k.lead END AS acquisition_id, v.subject, v.session_date, v.acq_time, ix.idx,
       CASE WHEN k.is_sorted THEN 'sorted' WHEN k.raw_mark THEN 'raw' WHEN k.type = 'result' THEN 'result' ELSE 'other' END AS kind,
       k.created, CASE WHEN NOT k.parsed THEN 'unparsed_name' END AS reason
FROM k LEFT JOIN v USING (asset_id) LEFT JOIN ix ON ix.subject = v.subject AND ix.session_date = v.session_date AND ix.acq_time = v.acq_time
