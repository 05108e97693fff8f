-- Per session, the latest good kilosort2_5 output, else the latest errored one.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id,
       arg_max(asset_id, (NOT coalesce(is_sorting_error, false), created, asset_id)) AS asset_id,
       arg_max(name, (NOT coalesce(is_sorting_error, false), created, asset_id)) AS name,
       arg_max(created, (NOT coalesce(is_sorting_error, false), created, asset_id)) AS created,
       bool_and(coalesce(is_sorting_error, false)) AS all_errored,
       coalesce(max((created, asset_id)) FILTER (WHERE coalesce(is_sorting_error, false))
                > arg_max((created, asset_id), (NOT coalesce(is_sorting_error, false), created, asset_id)), false) AS newer_errored
FROM sm WHERE is_sorted AND sorter = 'kilosort2_5' AND NOT coalesce(is_sorting_analyzer, false)
GROUP BY session_id
