-- Distinct active jobs per queue by each job's latest observed state.
WITH s AS (SELECT job_id, arg_max(state, (observed_at, event_id)) AS state FROM job_observations GROUP BY job_id),
o AS (SELECT DISTINCT process, job.id AS job_id FROM job_ledger WHERE job.id IS NOT NULL)
SELECT o.process, count(DISTINCT CASE WHEN s.state IN ('running', 'initializing') THEN o.job_id END) AS active_jobs
FROM o JOIN s USING (job_id) GROUP BY o.process
