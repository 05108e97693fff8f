-- Sorted, raw and result flags of every distinct asset.
WITH a AS (SELECT DISTINCT ON (asset_id) * FROM data_assets),
f AS (
  SELECT asset_id, name,
         coalesce(contains(name, 'ecephys') AND contains(name, 'sorted'), false) AS is_sorted,
         coalesce(custom_metadata['data level'] = 'raw data', false) AS raw_meta,
         coalesce(list_contains(tags, 'raw'), false) AS raw_tag,
         coalesce(type = 'result', false) AS is_result
  FROM a)
SELECT asset_id, name, is_sorted, (NOT is_sorted) AND (raw_meta OR raw_tag) AS is_raw, is_result FROM f
