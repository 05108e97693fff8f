-- Every session with all assets of the acquisition its idx names.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT s.session_id, vi.acquisition_id, vi.asset_id, vi.name, vi.created
FROM reg s JOIN vi ON vi.subject = s.subject AND vi.session_date = s.session_date AND vi.idx = s.idx
