-- The first recording folder two levels below each Record Node entry of a session's raw files.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
nodes AS (
  SELECT DISTINCT p.session_id, l.path AS record_node
  FROM raw_pick p JOIN listed l ON l.root = p.root
  WHERE contains(l.path, 'Record Node') AND NOT contains(l.path, 'zarr'))
SELECT n.session_id, n.record_node,
       (SELECT min(o.path) FROM obj o WHERE starts_with(o.path, n.record_node || '/') AND starts_with(o.name, 'recording')
          AND len(string_split(substr(o.path, length(n.record_node) + 2), '/')) = 2) AS recording_dir,
       CASE WHEN (SELECT min(o.path) FROM obj o WHERE starts_with(o.path, n.record_node || '/') AND starts_with(o.name, 'recording')
          AND len(string_split(substr(o.path, length(n.record_node) + 2), '/')) = 2) IS NULL THEN 'no_recording' END AS reason
FROM nodes n
