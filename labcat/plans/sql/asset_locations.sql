-- Source root by origin and result root by bucket (or the default bucket) for every distinct asset.
WITH a AS (SELECT DISTINCT ON (asset_id) * FROM data_assets)
SELECT asset_id,
       CASE WHEN source_bucket IS NULL OR source_bucket.bucket IS NULL THEN NULL
            WHEN source_bucket.origin = 'aws' THEN 's3://' || source_bucket.bucket || '/' || coalesce(source_bucket.prefix, '')
            WHEN source_bucket.origin = 'gcp' THEN 'gs://' || source_bucket.bucket || '/' || coalesce(source_bucket.prefix, '')
       END AS source_root,
       's3://' || coalesce(source_bucket.bucket, 'lab-results') || '/' || asset_id AS result_root,
       CASE WHEN source_bucket IS NULL THEN 'no_source'
            WHEN source_bucket.bucket IS NULL THEN 'no_bucket'
            WHEN source_bucket.origin IS DISTINCT FROM 'aws' AND source_bucket.origin IS DISTINCT FROM 'gcp' THEN 'unknown_origin'
       END AS reason
FROM a
