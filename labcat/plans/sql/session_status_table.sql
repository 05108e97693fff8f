-- The status table: one row per ephys session with acquisition id, raw and surface asset ids and 0/1 flags.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT * FROM status
