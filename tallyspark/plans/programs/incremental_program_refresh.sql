-- with: program_rows
-- Cleaned program rows with their workbook's modification time.
, v AS (SELECT src, max(modified_at) AS modified_at FROM sheet_cells WHERE sheet = 'pivot table by gender' GROUP BY src)
SELECT c.src, c.row_idx, c.faculty, c.program, c.men, c.women, c.not_reported, c.total, v.modified_at
FROM clean c JOIN v USING (src)
