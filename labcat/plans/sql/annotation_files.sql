-- Per-probe annotation files of ephys sessions in both layouts.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
tc AS (
  SELECT DISTINCT path,
         regexp_extract(name, '^Probe_([A-F])(\d+)_channels_(\d{6})_warped_processed_new_sorting\.csv$', 1) AS probe,
         CAST(regexp_extract(name, '^Probe_([A-F])(\d+)_channels_(\d{6})_warped_processed_new_sorting\.csv$', 2) AS BIGINT) AS n,
         regexp_extract(name, '^Probe_([A-F])(\d+)_channels_(\d{6})_warped_processed_new_sorting\.csv$', 3) AS named,
         regexp_extract(parent, '^s3://lab-scratch/ccf-annotations/tissuecyte/(\d{6})$', 1) AS folder
  FROM object_listing
  WHERE regexp_matches(name, '^Probe_([A-F])(\d+)_channels_(\d{6})_warped_processed_new_sorting\.csv$')),
ib AS (
  SELECT DISTINCT path, string_split(substr(path, length('s3://lab-scratch/ccf-annotations/ibl/') + 1), '/') AS p
  FROM object_listing WHERE starts_with(path, 's3://lab-scratch/ccf-annotations/ibl/') AND name = 'ccf_channel_results.json')
SELECT r.session_id, 'tissuecyte' AS layout, tc.probe, tc.path
FROM reg r JOIN tc ON tc.folder <> '' AND tc.folder = tc.named AND CAST(tc.folder AS BIGINT) = r.subject AND tc.n = r.experiment_day
WHERE r.is_ephys
UNION
SELECT r.session_id, 'ibl', nullif(regexp_extract(ib.p[3], 'Probe[^A-F]*([A-F])', 1), ''), ib.path
FROM reg r JOIN ib ON len(ib.p) = 4 AND regexp_full_match(ib.p[1], '\d+') AND CAST(ib.p[1] AS BIGINT) = r.subject
  AND contains(ib.p[2], r.session_id)
WHERE r.is_ephys
