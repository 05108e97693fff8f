-- Each ephys session's first targeting row of the same subject and date, one row per probe letter.
WITH
-- include: _manifest_keys
-- include: _training_sessions
-- include: _registry
inputs AS (SELECT DISTINCT session AS input FROM probe_targeting),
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
firsts AS (
  SELECT p.subject, p.session_date, arg_min(t.row_id, t.row_id) AS row_id
  FROM probe_targeting t JOIN parsed p ON p.input = t.session WHERE p.reason IS NULL GROUP BY p.subject, p.session_date),
trow AS (SELECT f.subject, f.session_date, t.* EXCLUDE (row_id) FROM firsts f JOIN probe_targeting t USING (row_id)),
letters AS (SELECT * FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E'), ('F')) v(letter)),
rows AS (
  SELECT r.session_id, l.letter,
         nullif(CASE l.letter WHEN 'A' THEN trow.probe_a WHEN 'B' THEN trow.probe_b WHEN 'C' THEN trow.probe_c
                              WHEN 'D' THEN trow.probe_d WHEN 'E' THEN trow.probe_e ELSE trow.probe_f END, '') AS hole,
         trow.day, trow.implant
  FROM reg r JOIN trow ON trow.subject = r.subject AND trow.session_date = r.session_date CROSS JOIN letters l
  WHERE r.is_ephys)
SELECT session_id, letter, hole, day, implant,
       CASE implant WHEN '2002' THEN '0283-200-002' WHEN '2005' THEN '0283-200-005' WHEN '2006' THEN '0283-200-006' END AS drawing_id,
       CASE WHEN implant NOT IN ('2002', '2005', '2006') OR implant IS NULL THEN 'unknown_implant' END AS reason
FROM rows
UNION ALL
SELECT r.session_id, NULL, NULL, NULL, NULL, NULL, 'no_targeting' FROM reg r
WHERE r.is_ephys AND NOT EXISTS (SELECT 1 FROM trow WHERE trow.subject = r.subject AND trow.session_date = r.session_date)
