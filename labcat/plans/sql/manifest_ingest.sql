-- Manifest entries keyed by session, with flags and a reason for entries without a key.
WITH inputs AS (SELECT DISTINCT source_path AS input FROM manifest_entries),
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
SELECT m.entry_pos, m.session_type, m.project, p.subject, p.session_date,
       CASE WHEN p.reason IS NULL THEN CAST(coalesce(m.idx, p.idx) AS INTEGER) END AS idx,
       CASE WHEN p.reason IS NULL THEN lpad(CAST(p.subject AS VARCHAR), 6, '0') || '_' || strftime(p.session_date, '%Y-%m-%d')
            || CASE WHEN coalesce(m.idx, p.idx) > 0 THEN '_' || CAST(coalesce(m.idx, p.idx) AS VARCHAR) ELSE '' END END AS session_id,
       coalesce(contains(m.session_type, 'ephys'), false) AS is_ephys,
       coalesce(contains(m.session_type, 'sync') OR contains(m.session_type, 'ephys'), false) AS is_sync,
       m.session_kwargs IS NULL OR (json_valid(m.session_kwargs) AND json_type(m.session_kwargs) = 'OBJECT') AS options_valid,
       p.reason
FROM manifest_entries m LEFT JOIN parsed p ON p.input = m.source_path
