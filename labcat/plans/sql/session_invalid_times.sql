-- The invalid time intervals listed in registry session options.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
-- include: _assets
-- include: _status
it AS (
  SELECT session_id, CAST(json_extract(session_kwargs, '$.invalid_times') AS JSON[]) AS items
  FROM reg WHERE json_valid(session_kwargs) AND json_type(json_extract(session_kwargs, '$.invalid_times')) = 'ARRAY')
SELECT session_id, CAST(pos - 1 AS INTEGER) AS pos,
       TRY_CAST(json_extract(item, '$.start_time') AS DOUBLE) AS start_time,
       TRY_CAST(json_extract(item, '$.stop_time') AS DOUBLE) AS stop_time,
       json_extract_string(item, '$.reason') AS reason
FROM (SELECT session_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM it)
