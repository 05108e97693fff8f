-- Distinct listing paths with scheme, bucket, storage root and depth below it.
WITH o AS (SELECT DISTINCT ON (path) * FROM object_listing),
k AS (SELECT *, split_part(path, '://', 1) AS scheme, regexp_extract(path, '^[^:]*://(.*)$', 1) AS key FROM o)
SELECT path, scheme, split_part(key, '/', 1) AS bucket,
       CASE WHEN len(string_split(key, '/')) >= 2
            THEN scheme || '://' || split_part(key, '/', 1) || '/' || split_part(key, '/', 2) ELSE path END AS root,
       CAST(greatest(len(string_split(key, '/')) - 2, 0) AS INTEGER) AS depth,
       is_dir, size
FROM k
