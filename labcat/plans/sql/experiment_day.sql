-- Explicit day, else 1 plus the number of keyed entries of the same type, project and subject on earlier dates.
WITH
-- include: _manifest_keys
done AS (SELECT 1)
SELECT entry_pos,
       lpad(CAST(subject AS VARCHAR), 6, '0') || '_' || strftime(session_date, '%Y-%m-%d')
         || CASE WHEN fidx > 0 THEN '_' || CAST(fidx AS VARCHAR) ELSE '' END AS session_id,
       CAST(coalesce(day, rank() OVER (PARTITION BY session_type, project, subject ORDER BY session_date)) AS INTEGER)
         AS experiment_day
FROM keyed
