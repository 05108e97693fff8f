-- Sorting, surface channel and annotation flags of every session.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id, is_sorted, is_surface AS is_surface_channels,
       CASE WHEN is_surface THEN surf_sorted END AS is_surface_channels_sorted, is_annotated
FROM flags
