-- Video and video-derived output flags of every session.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT session_id, is_video, is_video AND has_eye AS is_dlc_eye, is_video AND has_side AS is_dlc_side,
       is_video AND has_face AS is_dlc_face, is_video AND has_facemap AND NOT is_void AS is_facemap,
       is_video AND has_gamma AS is_gamma_encoding, is_video AND has_gamma AND has_lp AS is_LPFaceParts
FROM flags
