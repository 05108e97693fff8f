-- After all assets have streamed in, the status table equals the batch status table.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT * FROM status
