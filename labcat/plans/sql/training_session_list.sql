-- Training sessions from subject sheets of both sources; the second source replaces the first per subject.
WITH
-- include: _training_sessions
done AS (SELECT 1)
SELECT subject, nsb, file, row_id, start_time, session_date, rig_name, task_version FROM training
