sm AS (
  SELECT s.session_id, s.is_ephys, vi.asset_id, vi.name, vi.created, vi.is_raw, vi.is_sorted, vi.sorter,
         vi.is_sorting_analyzer, vi.is_sorting_error, vi.source_root, vi.provenance
  FROM reg s JOIN vi ON vi.subject = s.subject AND vi.session_date = s.session_date AND vi.idx = s.idx),
raw_pick AS (
  SELECT session_id, arg_max(asset_id, (starts_with(name, 'ecephys'), created, asset_id)) AS asset_id,
         arg_max(name, (starts_with(name, 'ecephys'), created, asset_id)) AS name,
         arg_max(created, (starts_with(name, 'ecephys'), created, asset_id)) AS created,
         arg_max_null(source_root, (starts_with(name, 'ecephys'), created, asset_id)) AS root
  FROM sm WHERE is_raw GROUP BY session_id),
sorted_pick AS (
  SELECT session_id FROM sm
  WHERE is_sorted AND sorter = 'kilosort2_5' AND NOT coalesce(is_sorting_analyzer, false) GROUP BY session_id),
surface_day AS (
  SELECT subject, session_date, arg_max(asset_id, (created, asset_id)) AS asset_id,
         arg_max_null(source_root, (created, asset_id)) AS root
  FROM vi WHERE idx = 1 AND is_raw GROUP BY subject, session_date),
procs AS (SELECT * FROM (VALUES ('dlc_eye'), ('dlc_side'), ('dlc_face'), ('facemap'), ('GammaEncoding'),
                                ('LPFaceParts'), ('LFP_Subsampled')) t(process)),
proc_pick AS (
  SELECT sm.session_id, procs.process, arg_max(sm.asset_id, (sm.created, sm.asset_id)) AS asset_id,
         arg_max(sm.name, (sm.created, sm.asset_id)) AS name, max(sm.created) AS created,
         arg_max_null(sm.provenance, (sm.created, sm.asset_id)) AS provenance
  FROM sm JOIN procs ON contains(sm.name, procs.process) GROUP BY sm.session_id, procs.process),
own_acq AS (
  SELECT s.session_id, uix.subject, uix.session_date, uix.acq_time
  FROM reg s JOIN uix ON uix.subject = s.subject AND uix.session_date = s.session_date AND uix.idx = s.idx),
void AS (
  SELECT f.session_id
  FROM proc_pick f JOIN uv src ON src.asset_id = f.provenance[1] AND src.is_raw
  LEFT JOIN own_acq o ON o.session_id = f.session_id
  WHERE f.process = 'facemap'
    AND NOT (src.subject IS NOT DISTINCT FROM o.subject AND src.session_date IS NOT DISTINCT FROM o.session_date
             AND src.acq_time IS NOT DISTINCT FROM o.acq_time)),
roots AS (SELECT DISTINCT root, rtrim(root, '/') AS rn FROM raw_pick WHERE root IS NOT NULL),
obj AS (SELECT DISTINCT ON (path) * FROM object_listing),
below AS (
  SELECT r.root, o.path, o.parent, o.name, o.is_dir,
         len(string_split(substr(o.path, length(r.rn) + 2), '/')) AS rel_depth
  FROM roots r JOIN obj o ON starts_with(o.path, r.rn || '/')),
eph_dirs AS (
  SELECT root, path FROM below WHERE rel_depth = 2 AND is_dir AND contains(split_part(name, '.', 1), 'ecephys')),
listed AS (
  SELECT b.root, b.path, b.name, b.rel_depth, b.is_dir FROM below b
  WHERE (b.rel_depth = 1 AND NOT b.is_dir) OR b.rel_depth = 2
     OR (b.rel_depth = 3 AND EXISTS (SELECT 1 FROM eph_dirs e WHERE e.root = b.root AND e.path = b.parent))),
meta AS (
  SELECT p.session_id, bool_or(l.name IN ('session.json', 'acquisition.json')) AS sj,
         bool_or(l.name IN ('rig.json', 'instrument.json')) AS rj
  FROM raw_pick p JOIN listed l ON l.root = p.root GROUP BY p.session_id),
roles AS (
  SELECT p.session_id,
         min(l.path) FILTER (WHERE contains(regexp_replace(l.name, '\.[^.]*$', ''), 'Behavior') AND contains(l.name, '.')
                               AND '.' || split_part(l.name, '.', -1) IN ('.mp4', '.avi', '.wmv', '.mov')) AS behavior_video
  FROM raw_pick p JOIN listed l ON l.root = p.root GROUP BY p.session_id),
flags AS (
  SELECT s.session_id, s.subject, s.session_date, s.idx, s.is_ephys,
    coalesce(rp.root IS NOT NULL AND (NOT s.is_ephys OR EXISTS (
        SELECT 1 FROM obj o WHERE o.parent = rp.root AND starts_with(o.name, 'ecephys'))), false) AS is_uploaded,
    EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = s.session_id AND q.process = 'dlc_side') AS has_side,
    EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = s.session_id AND q.process = 'dlc_face') AS has_face,
    coalesce(m.sj, false) AS is_session_json, coalesce(m.rj, false) AS is_rig_json,
    CASE WHEN NOT s.is_sync THEN false
         ELSE coalesce(CASE WHEN json_valid(s.session_kwargs) THEN TRY_CAST(json_extract(s.session_kwargs, '$.is_video') AS BOOLEAN) END,
                       s.is_ephys) END AS is_video,
    EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = s.session_id AND q.process = 'dlc_eye') AS has_eye,
    EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = s.session_id AND q.process = 'facemap') AS has_facemap,
    EXISTS (SELECT 1 FROM void w WHERE w.session_id = s.session_id) AS is_void,
    EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = s.session_id AND q.process = 'GammaEncoding') AS has_gamma,
    EXISTS (SELECT 1 FROM proc_pick q WHERE q.session_id = s.session_id AND q.process = 'LPFaceParts') AS has_lp,
    s.is_ephys AND EXISTS (SELECT 1 FROM sorted_pick x WHERE x.session_id = s.session_id) AS is_sorted,
    s.is_ephys AND (coalesce(CASE WHEN json_valid(s.session_kwargs)
                                  THEN list_contains(json_keys(s.session_kwargs), 'probe_letters_with_surface_channel_recording') END, false)
                    OR sd.asset_id IS NOT NULL) AS is_surface,
    coalesce((SELECT bool_or(contains(v1.name, 'sorted') AND v1.files > 6) FROM vi v1
              WHERE v1.subject = s.subject AND v1.session_date = s.session_date AND v1.idx = 1), false) AS surf_sorted,
    EXISTS (SELECT 1 FROM uix a0 JOIN annotations an ON an.acquisition_id = a0.acquisition_id
            WHERE a0.subject = s.subject AND a0.session_date = s.session_date AND a0.idx = 0) AS is_annotated,
    rp.asset_id AS raw_id, sd.asset_id AS surf_id
  FROM reg s
  LEFT JOIN raw_pick rp ON rp.session_id = s.session_id
  LEFT JOIN meta m ON m.session_id = s.session_id
  LEFT JOIN surface_day sd ON sd.subject = s.subject AND sd.session_date = s.session_date),
status AS (
  SELECT f.session_date AS date,
         coalesce(a.acquisition_id, 'ecephys_' || lpad(CAST(f.subject AS VARCHAR), 6, '0') || '_'
                  || strftime(f.session_date, '%Y-%m-%d') || '_??-??-??') AS session_id,
         coalesce(f.raw_id, '') AS raw_asset_id, coalesce(f.surf_id, '') AS surface_channels_asset_id,
         CAST(f.is_uploaded AS INTEGER) AS is_uploaded, CAST(f.is_sorted AS INTEGER) AS is_sorted,
         CASE WHEN f.is_surface THEN CAST(f.surf_sorted AS INTEGER) END AS is_surface_channels_sorted,
         CAST(f.is_annotated AS INTEGER) AS is_annotated,
         CAST(f.is_video AND f.has_eye AS INTEGER) AS is_dlc_eye,
         CAST(f.is_video AND f.has_facemap AND NOT f.is_void AS INTEGER) AS is_facemap,
         CAST(f.is_video AND f.has_gamma AS INTEGER) AS is_gamma_encoding,
         CAST(f.is_video AND f.has_gamma AND f.has_lp AS INTEGER) AS is_LPFaceParts,
         CAST(f.is_session_json AS INTEGER) AS is_session_json, CAST(f.is_rig_json AS INTEGER) AS is_rig_json
  FROM flags f LEFT JOIN uix a ON a.subject = f.subject AND a.session_date = f.session_date AND a.idx = f.idx
  WHERE f.is_ephys),
