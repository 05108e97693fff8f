-- Status rows counted per month of recording.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
done AS (SELECT 1)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS sessions, sum(is_uploaded)::BIGINT AS uploaded,
       sum(is_sorted)::BIGINT AS sorted, sum(is_annotated)::BIGINT AS annotated, sum(is_dlc_eye)::BIGINT AS dlc_eye,
       sum(is_facemap)::BIGINT AS facemap, sum(is_gamma_encoding)::BIGINT AS gamma_encoding,
       sum(is_LPFaceParts)::BIGINT AS lp_face_parts
FROM status GROUP BY 1
