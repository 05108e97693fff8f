-- Running or initializing jobs per queue after refreshing stored jobs.
WITH l AS (SELECT DISTINCT ON (queue_pos) * FROM job_ledger),
r AS (SELECT l.process, CASE WHEN c.job_id IS NOT NULL THEN c.state ELSE l.job.state END AS state
      FROM l LEFT JOIN computations c ON c.job_id = l.job.id)
SELECT process, count(*) FILTER (WHERE state IN ('running', 'initializing')) AS active_jobs FROM r GROUP BY process
