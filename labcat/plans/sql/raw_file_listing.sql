-- The listed entries under each session's raw root, or one no_listing row.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT p.session_id, l.path, CAST(l.rel_depth AS INTEGER) AS depth, l.is_dir,
       CASE WHEN l.path IS NULL THEN 'no_listing' END AS reason
FROM raw_pick p LEFT JOIN listed l ON l.root = p.root WHERE p.root IS NOT NULL
