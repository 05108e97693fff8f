mk0 AS (
  SELECT m.*,
    nullif(regexp_extract(source_path, '(?:^|\D)(20\d{2}-?\d{2}-?\d{2})(?:\D|$)', 1), '') AS k_date_txt,
    nullif(regexp_extract(
      regexp_replace(source_path,
        '(^|\D)20\d{2}-?\d{2}-?\d{2}(?:[_T ](?:[01]\d|2[0-3])[-:]?[0-5]\d[-:]?[0-5]\d|(\D|$))', ' \2', 'g'),
      '(?:^|\D)(\d{6})(?:\D|$)', 1), '') AS k_subj,
    coalesce(TRY_CAST(nullif(regexp_extract(source_path, '20\d{2}-?\d{2}-?\d{2}_(\d)$', 1), '') AS INTEGER), 0) AS k_idx
  FROM manifest_entries m),
mk AS (
  SELECT mk0.*, CAST(try_strptime(replace(k_date_txt, '-', ''), '%Y%m%d') AS DATE) AS k_date FROM mk0),
keyed AS (
  SELECT mk.*, CAST(k_subj AS BIGINT) AS subject, k_date AS session_date,
         CAST(coalesce(idx, k_idx) AS INTEGER) AS fidx
  FROM mk WHERE k_date IS NOT NULL AND k_subj IS NOT NULL),
