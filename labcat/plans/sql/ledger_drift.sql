-- Ledger rows whose stored job differs from the current record.
WITH l AS (SELECT DISTINCT ON (queue_pos) * FROM job_ledger)
SELECT l.process, l.session_id, l.queue_pos, c.job_id, l.job.state AS stored_state, c.state AS current_state
FROM l JOIN computations c ON c.job_id = l.job.id
WHERE l.job.state IS DISTINCT FROM c.state OR l.job.end_status IS DISTINCT FROM c.end_status
   OR l.job.has_results IS DISTINCT FROM c.has_results OR l.job.run_time IS DISTINCT FROM c.run_time
