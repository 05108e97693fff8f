-- Probe letters a sorting log skipped, in log order.
WITH p AS (
  SELECT job_id, string_split(text, 'Skipping further processing for this recording') AS pieces FROM job_logs),
q AS (SELECT job_id, list_slice(pieces, 1, len(pieces) - 1) AS kept FROM p)
SELECT job_id,
       coalesce(array_to_string(list_filter(list_transform(kept, lambda x: CASE WHEN contains(x, 'PREPROCESSING')
                  THEN regexp_extract(split_part(x, 'PREPROCESSING', -1), '[Pp]robe[ _-]?([A-F])', 1) END),
                  lambda y: y IS NOT NULL AND y <> ''), ''), '') AS skipped
FROM q
