-- Top-level entries of each session's chosen sorted, pose, facemap and subsampled-LFP assets.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
picks AS (
  SELECT session_id, 'sorted' AS process,
         arg_max(asset_id, (NOT coalesce(is_sorting_error, false), created, asset_id)) AS asset_id
  FROM sm WHERE is_sorted AND sorter = 'kilosort2_5' AND NOT coalesce(is_sorting_analyzer, false) GROUP BY session_id
  UNION ALL
  SELECT session_id, process, asset_id FROM proc_pick
  WHERE process IN ('dlc_eye', 'dlc_side', 'dlc_face', 'facemap', 'LFP_Subsampled')),
rr AS (SELECT p.*, 's3://' || coalesce(ua.source_bucket.bucket, 'lab-results') || '/' || ua.asset_id AS result_root
       FROM picks p JOIN ua USING (asset_id))
SELECT rr.session_id, rr.process, rr.asset_id, o.path, o.is_dir, o.size
FROM rr JOIN obj o ON o.parent = rr.result_root
