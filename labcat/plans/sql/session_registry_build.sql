-- One row per session key: the first manifest entry of a key wins whole; training-only sessions are added.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
done AS (SELECT 1)
SELECT subject, session_date, idx, session_id, project, is_ephys, is_sync, source_path, experiment_day,
       session_kwargs, notes, issues, source
FROM reg
