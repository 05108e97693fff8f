-- Per session and process, the latest matched asset whose name contains the process name.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id, process, asset_id, name, created FROM proc_pick
