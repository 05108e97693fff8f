-- The newest cache version holding each component file, numeric versions above other text.
WITH f AS (
  SELECT DISTINCT ON (path) path,
         regexp_extract(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$', 1) AS version,
         regexp_extract(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$', 2) AS folder,
         regexp_extract(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$', 3) AS stem
  FROM object_listing WHERE regexp_matches(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$')),
k AS (
  SELECT path, version, CASE WHEN folder = 'consolidated' THEN stem ELSE folder END AS component,
         CASE WHEN folder = 'consolidated' THEN 'consolidated' ELSE stem END AS target,
         regexp_full_match(version, 'v(\d+)\.(\d+)\.(\d+)') AS numeric
  FROM f)
SELECT component, target, arg_max(version, (numeric,
         CASE WHEN numeric THEN CAST(regexp_extract(version, '^v(\d+)', 1) AS HUGEINT) END,
         CASE WHEN numeric THEN CAST(regexp_extract(version, '^v\d+\.(\d+)', 1) AS HUGEINT) END,
         CASE WHEN numeric THEN CAST(regexp_extract(version, '^v\d+\.\d+\.(\d+)', 1) AS HUGEINT) END,
         CASE WHEN NOT numeric THEN version END, path)) AS version,
       arg_max(path, (numeric,
         CASE WHEN numeric THEN CAST(regexp_extract(version, '^v(\d+)', 1) AS HUGEINT) END,
         CASE WHEN numeric THEN CAST(regexp_extract(version, '^v\d+\.(\d+)', 1) AS HUGEINT) END,
         CASE WHEN numeric THEN CAST(regexp_extract(version, '^v\d+\.\d+\.(\d+)', 1) AS HUGEINT) END,
         CASE WHEN NOT numeric THEN version END, path)) AS path
FROM k GROUP BY component, target
