-- Jobs still active in their latest observation and silent for more than 24 hours before the last observation.
WITH s AS (SELECT job_id, arg_max({'state': state, 'observed_at': observed_at}, (observed_at, event_id)) AS o
           FROM job_observations GROUP BY job_id),
t AS (SELECT max(observed_at) AS t_ref FROM job_observations)
SELECT job_id, o.state AS state, o.observed_at AS observed_at,
       epoch_us(t_ref - o.observed_at) / 3.6e9 AS silent_hours
FROM s, t
WHERE o.state IN ('initializing', 'running', 'finalizing') AND o.observed_at < t_ref - INTERVAL 24 HOUR
