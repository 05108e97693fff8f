-- Epoch rows breaking uniqueness, ordering or the session reference, nulls passing every rule.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
g AS (SELECT session_id, start_time, stop_time, count(*) AS n FROM session_epochs GROUP BY ALL)
SELECT 'unique' AS rule, * FROM g WHERE session_id IS NOT NULL AND start_time IS NOT NULL AND stop_time IS NOT NULL AND n > 1
UNION ALL SELECT 'order', * FROM g WHERE stop_time < start_time
UNION ALL SELECT 'foreign_key', * FROM g WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM reg)
