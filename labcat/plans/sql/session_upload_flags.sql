-- Uploaded, session metadata and rig metadata flags of every session.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id, is_uploaded, is_session_json, is_rig_json FROM flags
