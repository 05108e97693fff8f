-- Sessions named by catalog assets that the registry lacks.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
done AS (SELECT 1)
SELECT lpad(CAST(subject AS VARCHAR), 6, '0') || '_' || strftime(session_date, '%Y-%m-%d')
         || CASE WHEN idx > 0 THEN '_' || CAST(idx AS VARCHAR) ELSE '' END AS session_id,
       count(DISTINCT asset_id) AS n_assets, bool_or(is_raw) AS has_raw
FROM vi
WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.subject = vi.subject AND r.session_date = vi.session_date AND r.idx = vi.idx)
GROUP BY subject, session_date, idx
