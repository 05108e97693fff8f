-- Files and bytes under each asset's root (source root for raw assets, else result root) per class and UTC year.
WITH
-- include: _assets
cls AS (
  SELECT asset_id, created,
         CASE WHEN is_sorted THEN 'sorted' WHEN (NOT is_sorted) AND raw_mark THEN 'raw' ELSE 'other' END AS class,
         CASE WHEN (NOT is_sorted) AND raw_mark THEN source_root
              ELSE 's3://' || coalesce(source_bucket.bucket, 'lab-results') || '/' || asset_id END AS root
  FROM up),
files AS (SELECT DISTINCT ON (path) path, size FROM object_listing WHERE NOT is_dir),
per_root AS (
  SELECT r.root, count(f.path) AS n_files, coalesce(sum(coalesce(f.size, 0)), 0) AS bytes
  FROM (SELECT DISTINCT root FROM cls WHERE root IS NOT NULL) r
  LEFT JOIN files f ON starts_with(f.path, r.root || '/') GROUP BY r.root)
SELECT class, CAST(year(to_timestamp(created) AT TIME ZONE 'UTC') AS INTEGER) AS year, count(DISTINCT asset_id) AS n_assets,
       CAST(coalesce(sum(n_files), 0) AS BIGINT) AS n_files, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM cls LEFT JOIN per_root USING (root) GROUP BY class, year
