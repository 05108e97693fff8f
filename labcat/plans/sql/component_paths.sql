-- Storage paths of every component per ephys session and consolidated, for version 0.0.210.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
comps AS (SELECT * FROM (VALUES ('session'), ('subject'), ('epochs'), ('trials'), ('performance'), ('vis_rf_mapping'),
            ('aud_rf_mapping'), ('optotagging'), ('invalid_times'), ('devices'), ('electrode_groups'), ('electrodes'),
            ('units'), ('spike_amplitudes'), ('spike_times'), ('licks'), ('running_speed')) v(component)),
req AS (SELECT r.session_id, c.component FROM reg r CROSS JOIN comps c WHERE r.is_ephys
        UNION ALL SELECT NULL, component FROM comps)
SELECT session_id, component,
       CASE WHEN session_id IS NOT NULL AND component IN ('licks', 'running_speed') THEN NULL
            WHEN session_id IS NOT NULL THEN 'v0.0.210/' || component || '/' || session_id
                 || CASE WHEN component IN ('spike_times', 'licks', 'running_speed') THEN '.zarr' ELSE '.parquet' END
            ELSE 'v0.0.210/consolidated/' || component
                 || CASE WHEN component IN ('spike_times', 'licks', 'running_speed') THEN '.zarr' ELSE '.parquet' END END AS path,
       CASE WHEN session_id IS NOT NULL THEN 'nwb/v0.0.210/' || session_id || '.nwb' END AS nwb_path,
       CASE WHEN session_id IS NOT NULL AND component IN ('licks', 'running_speed') THEN 'no_session_form' END AS reason
FROM req
