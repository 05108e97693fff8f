-- Face-part pose prediction CSVs per session and camera inside the chosen LPFaceParts asset.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
lp AS (
  SELECT q.session_id, 's3://' || coalesce(ua.source_bucket.bucket, 'lab-results') || '/' || ua.asset_id AS r,
         lpad(CAST(s.subject AS VARCHAR), 6, '0') || '_' || strftime(s.session_date, '%Y-%m-%d') AS tag
  FROM proc_pick q JOIN ua USING (asset_id) JOIN reg s ON s.session_id = q.session_id WHERE q.process = 'LPFaceParts'),
dd AS (SELECT lp.session_id, lp.tag, min(o.path) AS d FROM lp JOIN obj o ON o.parent = lp.r AND contains(o.name, lp.tag)
       GROUP BY lp.session_id, lp.tag),
cams AS (SELECT dd.*, cam.camera, dd.d || '/' || cam.camera AS c FROM dd CROSS JOIN (VALUES ('side'), ('face')) cam(camera))
SELECT DISTINCT cams.session_id, cams.camera, o.path
FROM cams JOIN obj o ON starts_with(o.path, cams.c || '/')
WHERE len(string_split(substr(o.path, length(cams.c) + 2), '/')) = 2
  AND ends_with(o.name, '.csv') AND contains(substr(o.name, 1, length(o.name) - 4), '_' || cams.tag || '_')
