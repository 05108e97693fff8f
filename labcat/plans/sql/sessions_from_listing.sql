-- Per subject folder, the sorted distinct sessions parsed from its entries' names.
WITH fo AS (
  SELECT DISTINCT path, CAST(regexp_extract(name, '(?:^|\D)(\d{6})(?:\D|$)', 1) AS BIGINT) AS subject FROM object_listing
  WHERE is_dir AND parent = 's3://lab-scratch/behavior-task/Data'
    AND NOT (contains(name, 'test') OR contains(name, '366122') OR contains(name, '000000') OR contains(name, '555555')
             OR contains(name, 'retired') OR contains(name, 'sound'))
    AND regexp_extract(name, '(?:^|\D)(\d{6})(?:\D|$)', 1) <> ''),
kids AS (SELECT DISTINCT o.parent, o.name FROM object_listing o JOIN fo ON o.parent = fo.path),
inputs AS (SELECT DISTINCT name AS input FROM kids),
k0 AS (
  SELECT input,
    nullif(regexp_extract(input, '(?:^|\D)(20\d{2}-?\d{2}-?\d{2})(?:\D|$)', 1), '') AS date_txt,
    nullif(regexp_extract(regexp_extract(input, '(?s)(?:^|\D)20\d{2}-?\d{2}-?\d{2}(?:(\D.*)|$)', 1),
                          '^[_T ]((?:[01]\d|2[0-3])[-:]?[0-5]\d[-:]?[0-5]\d)', 1), '') AS time_txt,
    nullif(regexp_extract(
      regexp_replace(input,
        '(^|\D)20\d{2}-?\d{2}-?\d{2}(?:[_T ](?:[01]\d|2[0-3])[-:]?[0-5]\d[-:]?[0-5]\d|(\D|$))', ' \2', 'g'),
      '(?:^|\D)(\d{6})(?:\D|$)', 1), '') AS subj,
    coalesce(TRY_CAST(nullif(regexp_extract(input, '20\d{2}-?\d{2}-?\d{2}_(\d)$', 1), '') AS INTEGER), 0) AS kidx
  FROM inputs),
k1 AS (
  SELECT k0.*, CAST(try_strptime(replace(date_txt, '-', ''), '%Y%m%d') AS DATE) AS d,
         CASE WHEN CAST(try_strptime(replace(date_txt, '-', ''), '%Y%m%d') AS DATE) IS NULL THEN 'no_date'
              WHEN subj IS NULL THEN 'no_subject' END AS reason
  FROM k0),
parsed AS (
  SELECT input,
         CASE WHEN reason IS NULL THEN CAST(subj AS BIGINT) END AS subject,
         CASE WHEN reason IS NULL THEN d END AS session_date,
         CASE WHEN reason IS NULL AND time_txt IS NOT NULL THEN
           substr(regexp_replace(time_txt, '[-:]', '', 'g'), 1, 2) || ':' || substr(regexp_replace(time_txt, '[-:]', '', 'g'), 3, 2)
           || ':' || substr(regexp_replace(time_txt, '[-:]', '', 'g'), 5, 2) END AS acq_time,
         CASE WHEN reason IS NULL THEN kidx END AS idx,
         CASE WHEN reason IS NULL THEN subj || '_' || strftime(d, '%Y-%m-%d') || CASE WHEN kidx > 0 THEN '_' || CAST(kidx AS VARCHAR) ELSE '' END END
           AS session_id,
         reason
  FROM k1),
done AS (SELECT 1)
SELECT fo.path, fo.subject,
       coalesce((SELECT list_sort(list(DISTINCT p.session_id)) FROM kids JOIN parsed p ON p.input = kids.name
                 WHERE kids.parent = fo.path AND p.session_id IS NOT NULL), CAST([] AS VARCHAR[])) AS sessions
FROM fo
