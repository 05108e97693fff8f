-- Uploaded ephys sessions lacking a process's output that pass its video and prerequisite gates.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT pc.process, f.session_id, f.session_date
FROM flags f CROSS JOIN process_catalog pc
WHERE f.is_ephys AND f.is_uploaded
  AND NOT CASE WHEN pc.process = 'sorting' THEN EXISTS (SELECT 1 FROM sm WHERE sm.session_id = f.session_id AND sm.is_sorted
                                                          AND sm.sorter = 'kilosort2_5' AND NOT coalesce(sm.is_sorting_analyzer, false))
               ELSE EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = f.session_id AND q.process = pc.process) END
  AND (NOT coalesce(pc.needs_video, false)
       OR EXISTS (SELECT 1 FROM roles r WHERE r.session_id = f.session_id AND r.behavior_video IS NOT NULL))
  AND (pc.prerequisite IS NULL
       OR EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = f.session_id AND q.process = pc.prerequisite))
