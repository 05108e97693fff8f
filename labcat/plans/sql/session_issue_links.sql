-- One row per issue link of each registry session.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
done AS (SELECT 1)
SELECT session_id, CAST(pos - 1 AS INTEGER) AS pos, link
FROM (SELECT session_id, unnest(issues) AS link, generate_subscripts(issues, 1) AS pos FROM reg WHERE len(issues) > 0)
