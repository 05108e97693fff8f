-- Finished, error-free queued jobs without an asset yet, as new catalog rows.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
-- include: _ledger_keys
cand AS (
  SELECT r.*, rp.name AS raw_name,
         rp.name || '_' || CASE WHEN r.process = 'sorting' THEN 'sorted' ELSE r.process END || '_'
           || strftime(make_timestamp(r.created * 1000000), '%Y-%m-%d_%H-%M-%S') AS new_name
  FROM refreshed r JOIN raw_pick rp ON rp.session_id = r.canonical_session_id
  WHERE r.state = 'completed' AND r.end_status IS DISTINCT FROM 'failed' AND r.job_id NOT IN (SELECT job_id FROM errs))
SELECT process, session_id, job_id, new_name AS name,
       [lpad(CAST(k_subject AS VARCHAR), 6, '0'), 'derived', 'ephys', 'results'] AS tags,
       MAP {'data level': 'derived data', 'experiment type': 'ecephys', 'modality': 'Extracellular electrophysiology',
            'subject id': lpad(CAST(k_subject AS VARCHAR), 6, '0')} AS custom_metadata
FROM cand c
WHERE CASE WHEN process = 'sorting' THEN NOT EXISTS (SELECT 1 FROM data_assets d WHERE d.name = c.new_name)
           ELSE NOT EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = c.canonical_session_id AND q.process = c.process) END
