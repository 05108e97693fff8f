-- Finished, active and started flags of every job.
SELECT job_id, state,
       coalesce(state = 'completed', false) AS is_finished,
       coalesce(state IN ('running', 'initializing'), false) AS is_active,
       coalesce(state IN ('completed', 'running', 'initializing'), false) AS is_started
FROM computations
