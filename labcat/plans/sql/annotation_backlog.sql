-- Sorted ephys sessions still lacking annotations, with days waited until 2025-01-01.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id, date, CAST(DATE '2025-01-01' - date AS INTEGER) AS days_waiting
FROM status WHERE is_sorted = 1 AND is_annotated = 0
