-- Workbook cells as normalized sheet rows with slugged column names and trimmed values.
WITH
-- include: _training_sessions
done AS (SELECT 1)
SELECT file, sheet, row_id, col AS "column", value FROM norm
