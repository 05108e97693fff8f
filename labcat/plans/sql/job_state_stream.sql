-- The observation with the greatest (observed_at, event_id) of every job.
SELECT job_id, o.event_id, o.observed_at, o.state, o.end_status, o.has_results, o.run_time, o.result_names
FROM (SELECT job_id, arg_max({'event_id': event_id, 'observed_at': observed_at, 'state': state, 'end_status': end_status,
                             'has_results': has_results, 'run_time': run_time, 'result_names': result_names},
                            (observed_at, event_id)) AS o
      FROM job_observations GROUP BY job_id)
