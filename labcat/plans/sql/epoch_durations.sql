-- Whole-second epoch durations in minutes, two decimals.
SELECT session_id, tags, round((floor(stop_time) - floor(start_time)) / 60.0, 2) AS duration_min
FROM session_epochs WHERE start_time IS NOT NULL AND stop_time IS NOT NULL
