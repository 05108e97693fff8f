-- Per cache version and component: session files to consolidate, their bytes and any consolidated copy.
WITH f AS (
  SELECT DISTINCT ON (path) path, size,
         regexp_extract(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$', 1) AS version,
         regexp_extract(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$', 2) AS folder,
         regexp_extract(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$', 3) AS stem
  FROM object_listing WHERE regexp_matches(path, '^s3://lab-scratch/session-caches/([^/]+)/([^/]+)/([^/]+)\.(parquet|zarr)$')),
k AS (SELECT path, size, version, CASE WHEN folder = 'consolidated' THEN stem ELSE folder END AS component,
             folder = 'consolidated' AS cons FROM f),
per AS (SELECT version, component, count(*) AS n_sessions, sum(coalesce(size, 0)) AS total_bytes, max(path) AS last_session_file
        FROM k WHERE NOT cons GROUP BY version, component),
c AS (SELECT version, component, min(path) AS consolidated_path FROM k WHERE cons GROUP BY version, component)
SELECT per.version, per.component, per.n_sessions, CAST(per.total_bytes AS BIGINT) AS total_bytes, per.last_session_file,
       c.consolidated_path, c.consolidated_path IS NOT NULL AS has_consolidated
FROM per LEFT JOIN c USING (version, component)
