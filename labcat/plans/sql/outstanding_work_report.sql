-- Backlog, queued, active, errored and done entries per process.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
-- include: _ledger_keys
bl AS (
  SELECT pc.process, count(*) AS n
  FROM flags f CROSS JOIN process_catalog pc
  WHERE f.is_ephys AND f.is_uploaded
    AND NOT CASE WHEN pc.process = 'sorting' THEN EXISTS (SELECT 1 FROM sm WHERE sm.session_id = f.session_id AND sm.is_sorted
                                                            AND sm.sorter = 'kilosort2_5' AND NOT coalesce(sm.is_sorting_analyzer, false))
                 ELSE EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = f.session_id AND q.process = pc.process) END
    AND (NOT coalesce(pc.needs_video, false)
         OR EXISTS (SELECT 1 FROM roles r WHERE r.session_id = f.session_id AND r.behavior_video IS NOT NULL))
    AND (pc.prerequisite IS NULL
         OR EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = f.session_id AND q.process = pc.prerequisite))
  GROUP BY pc.process),
cnt AS (
  SELECT process,
         count(*) FILTER (WHERE stored IS NULL) AS queued,
         count(*) FILTER (WHERE state IN ('running', 'initializing')) AS active,
         count(*) FILTER (WHERE job_id IN (SELECT job_id FROM errs)) AS errored,
         count(*) FILTER (WHERE state = 'completed' AND job_id NOT IN (SELECT job_id FROM errs)) AS done
  FROM refreshed GROUP BY process)
SELECT pc.process, CAST(coalesce(bl.n, 0) AS BIGINT) AS backlog, CAST(coalesce(c.queued, 0) AS BIGINT) AS queued,
       CAST(coalesce(c.active, 0) AS BIGINT) AS active, CAST(coalesce(c.errored, 0) AS BIGINT) AS errored,
       CAST(coalesce(c.done, 0) AS BIGINT) AS done
FROM process_catalog pc LEFT JOIN bl USING (process) LEFT JOIN cnt c USING (process)
