-- Stimulus files per subject folder; per day only the largest task file stays.
WITH f AS (
  SELECT DISTINCT ON (path) path, size, name,
         regexp_extract(parent, '^s3://lab-scratch/behavior-task/Data/(\d{6})$', 1) AS folder,
         regexp_extract(name, '^([^_]+)_(\d{6}|test)_(\d{8})_(\d{6})\.hdf5$', 1) AS task,
         regexp_extract(name, '^([^_]+)_(\d{6}|test)_(\d{8})_(\d{6})\.hdf5$', 2) AS who,
         CAST(try_strptime(regexp_extract(name, '^([^_]+)_(\d{6}|test)_(\d{8})_(\d{6})\.hdf5$', 3), '%Y%m%d') AS DATE) AS session_date,
         regexp_extract(name, '^([^_]+)_(\d{6}|test)_(\d{8})_(\d{6})\.hdf5$', 4) AS t
  FROM object_listing WHERE NOT is_dir AND size > 0),
k AS (
  SELECT *, CAST(folder AS BIGINT) AS subject, who = 'test' AS is_test, contains(task, 'DynamicRouting') AS is_task
  FROM f WHERE folder <> '' AND task <> '' AND (who = folder OR who = 'test') AND session_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY subject, session_date, is_task ORDER BY size DESC, is_test, path) AS rn FROM k)
SELECT subject, task, session_date, substr(t, 1, 2) || ':' || substr(t, 3, 2) || ':' || substr(t, 5, 2) AS start_time,
       size, path, is_test
FROM r WHERE NOT is_task OR rn = 1
