-- Each session's latest facemap output, void when made from another session's raw asset.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT f.session_id, f.asset_id, f.provenance[1] AS source_asset_id,
       coalesce(src.asset_id IS NOT NULL AND NOT (src.subject IS NOT DISTINCT FROM o.subject
                AND src.session_date IS NOT DISTINCT FROM o.session_date AND src.acq_time IS NOT DISTINCT FROM o.acq_time), false)
         AS is_void
FROM proc_pick f LEFT JOIN uv src ON src.asset_id = f.provenance[1] AND src.is_raw
LEFT JOIN own_acq o ON o.session_id = f.session_id
WHERE f.process = 'facemap'
