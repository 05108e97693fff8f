-- Queue rows keyed by canonical session, with queued and superseded flags.
WITH
-- include: _ledger_keys
done AS (SELECT 1)
SELECT process, session_id, canonical_session_id, queue_pos, job.id AS job_id, job.state AS job_state, job IS NULL AS is_queued,
       coalesce(canonical_session_id IS NOT NULL
                AND queue_pos < max(queue_pos) OVER (PARTITION BY process, canonical_session_id), false) AS is_superseded
FROM lg
