-- Per session, the raw asset: names beginning ecephys first, then the latest.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id, asset_id, name, created, root FROM raw_pick
