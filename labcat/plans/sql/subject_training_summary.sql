-- Per subject: training history and the gap from first training to first ephys recording.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
t AS (SELECT subject, count(*) AS n, min(session_date) AS f, max(session_date) AS l FROM training GROUP BY subject),
e AS (SELECT subject, min(session_date) AS fe FROM reg WHERE is_ephys GROUP BY subject)
SELECT coalesce(t.subject, e.subject) AS subject, CAST(coalesce(t.n, 0) AS BIGINT) AS training_sessions,
       t.f AS first_training, t.l AS last_training, e.fe AS first_ephys, CAST(e.fe - t.f AS INTEGER) AS gap_days
FROM t FULL OUTER JOIN e ON t.subject = e.subject
