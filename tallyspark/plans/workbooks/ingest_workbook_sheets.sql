-- Body cells of the known sheet layouts named by their header cell.
WITH c AS (
    SELECT DISTINCT src, sheet, row_idx, col_idx, value, kind,
           CASE WHEN sheet = 'pivot table by gender' THEN 11 ELSE 8 END AS hrow
    FROM sheet_cells
    WHERE sheet IN ('pivot table by gender', 'pivot table')
      AND (sheet <> 'pivot table by gender' OR col_idx <= 4)
),
h AS (
    SELECT src, sheet, col_idx, min(value) AS col FROM c
    WHERE row_idx = hrow AND value IS NOT NULL GROUP BY ALL
)
SELECT c.src, c.sheet, c.row_idx, h.col AS "column", c.value, c.kind
FROM c JOIN h USING (src, sheet, col_idx) WHERE c.row_idx > c.hrow
