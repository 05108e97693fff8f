-- Raw and sorted mounts of an export run per session.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT f.session_id, 'raw' AS mount, f.raw_id AS asset_id FROM flags f WHERE f.is_uploaded
UNION ALL
SELECT f.session_id, 'sorted', (SELECT arg_max(asset_id, (NOT coalesce(is_sorting_error, false), created, asset_id)) FROM sm
                                WHERE sm.session_id = f.session_id AND sm.is_sorted AND sm.sorter = 'kilosort2_5'
                                  AND NOT coalesce(sm.is_sorting_analyzer, false))
FROM flags f WHERE f.is_sorted
