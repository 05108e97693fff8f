-- Uploaded ephys sessions of the main project.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT r.subject, r.session_date, r.idx, r.session_id
FROM reg r JOIN flags f USING (session_id)
WHERE r.is_ephys AND r.project = 'DynamicRouting' AND f.is_uploaded
