-- Subject folders of the behaviour repository without denied names, with doubles flagged.
WITH d AS (
  SELECT DISTINCT path, CAST(regexp_extract(name, '(?:^|\D)(\d{6})(?:\D|$)', 1) AS BIGINT) AS subject FROM object_listing
  WHERE is_dir AND parent = 's3://lab-scratch/behavior-task/Data'
    AND NOT (contains(name, 'test') OR contains(name, '366122') OR contains(name, '000000') OR contains(name, '555555')
             OR contains(name, 'retired') OR contains(name, 'sound'))
    AND regexp_extract(name, '(?:^|\D)(\d{6})(?:\D|$)', 1) <> '')
SELECT subject, path, count(*) OVER (PARTITION BY subject) > 1 AS conflict FROM d
