-- Backlog sessions appended to their process's queue, oldest first, numbered after its last entry.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
-- include: _ledger_keys
bl AS (
  SELECT pc.process, f.session_id, f.session_date
  FROM flags f CROSS JOIN process_catalog pc
  WHERE f.is_ephys AND f.is_uploaded AND pc.process <> 'sorting'
    AND NOT EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = f.session_id AND q.process = pc.process)
    AND (NOT coalesce(pc.needs_video, false)
         OR EXISTS (SELECT 1 FROM roles r WHERE r.session_id = f.session_id AND r.behavior_video IS NOT NULL))
    AND (pc.prerequisite IS NULL
         OR EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = f.session_id AND q.process = pc.prerequisite))),
new AS (
  SELECT * FROM bl
  WHERE NOT EXISTS (SELECT 1 FROM lg WHERE lg.process = bl.process AND lg.canonical_session_id = bl.session_id))
SELECT process, session_id,
       CAST(coalesce((SELECT max(queue_pos) FROM lg WHERE lg.process = new.process), 0)
            + row_number() OVER (PARTITION BY process ORDER BY session_date, session_id) AS BIGINT) AS queue_pos
FROM new
