-- The raw asset's root, else the local path rebased onto the mirror, else null.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT r.session_id,
       coalesce(p.root, CASE WHEN starts_with(r.source_path, '//lab-share/recordings/') AND length(r.source_path) > 23
                             THEN 's3://lab-mirror/recordings/' || substr(r.source_path, 24) END) AS cloud_path
FROM reg r LEFT JOIN raw_pick p ON p.session_id = r.session_id
