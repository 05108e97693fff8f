-- Stored jobs replaced by their current records; queued rows stay null.
WITH l AS (SELECT DISTINCT ON (queue_pos) * FROM job_ledger)
SELECT l.process, l.session_id, l.queue_pos,
       CASE WHEN c.job_id IS NOT NULL THEN c.job_id ELSE l.job.id END AS job_id,
       CASE WHEN c.job_id IS NOT NULL THEN c.name ELSE l.job.name END AS job_name,
       CASE WHEN c.job_id IS NOT NULL THEN c.created ELSE l.job.created END AS created,
       CASE WHEN c.job_id IS NOT NULL THEN c.run_time ELSE l.job.run_time END AS run_time,
       CASE WHEN c.job_id IS NOT NULL THEN c.state ELSE l.job.state END AS state,
       CASE WHEN c.job_id IS NOT NULL THEN c.end_status ELSE l.job.end_status END AS end_status,
       CASE WHEN c.job_id IS NOT NULL THEN c.has_results ELSE l.job.has_results END AS has_results,
       c.job_id IS NOT NULL AS refreshed
FROM l LEFT JOIN computations c ON c.job_id = l.job.id
