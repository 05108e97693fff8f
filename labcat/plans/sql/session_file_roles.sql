-- Sync file, videos and settings file of each session among its raw files.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT p.session_id,
       min(l.path) FILTER (WHERE contains(CASE WHEN contains(l.name, '.') THEN '.' || split_part(l.name, '.', -1) ELSE '' END, '.h5')) AS sync_file,
       min(l.path) FILTER (WHERE contains(regexp_replace(l.name, '\.[^.]*$', ''), 'Behavior')
                             AND contains(l.name, '.') AND '.' || split_part(l.name, '.', -1) IN ('.mp4', '.avi', '.wmv', '.mov')) AS behavior_video,
       min(l.path) FILTER (WHERE contains(regexp_replace(l.name, '\.[^.]*$', ''), 'Eye')
                             AND contains(l.name, '.') AND '.' || split_part(l.name, '.', -1) IN ('.mp4', '.avi', '.wmv', '.mov')) AS eye_video,
       min(l.path) FILTER (WHERE contains(regexp_replace(l.name, '\.[^.]*$', ''), 'Face')
                             AND contains(l.name, '.') AND '.' || split_part(l.name, '.', -1) IN ('.mp4', '.avi', '.wmv', '.mov')) AS face_video,
       min(l.path) FILTER (WHERE l.is_dir AND NOT contains(CASE WHEN contains(l.name, '.') THEN '.' || split_part(l.name, '.', -1) ELSE '' END, '.zarr')) || '/settings.xml' AS settings_xml
FROM raw_pick p JOIN listed l ON l.root = p.root GROUP BY p.session_id
