-- Layout and missing header names of every pivot sheet.
WITH c AS (
    SELECT DISTINCT src, sheet, row_idx, col_idx, value,
           CASE WHEN sheet = 'pivot table by gender' THEN 11 ELSE 8 END AS hrow
    FROM sheet_cells WHERE sheet IN ('pivot table by gender', 'pivot table')
),
s AS (
    SELECT src, sheet,
           list(DISTINCT value) FILTER (WHERE row_idx = hrow AND value IS NOT NULL
                                          AND (sheet <> 'pivot table by gender' OR col_idx <= 4)) AS present,
           min(value) FILTER (WHERE row_idx = hrow AND col_idx = 0) AS first
    FROM c GROUP BY ALL
),
l AS (
    SELECT *, CASE WHEN sheet = 'pivot table by gender' THEN 'programs'
                   WHEN first = 'Age' THEN 'age'
                   WHEN first = 'Fiscal Year' THEN 'intake' ELSE 'unknown' END AS layout
    FROM s
),
n AS (
    SELECT *, CASE layout WHEN 'programs' THEN ['Faculty', 'Program', 'Men', 'Women', 'Not reported']
                          WHEN 'age' THEN ['2023'] WHEN 'intake' THEN ['Faculty', ' Grand Total']
                          ELSE []::VARCHAR[] END AS needed
    FROM l
)
SELECT src, sheet, layout,
       list_sort(list_filter(needed, lambda x: NOT list_contains(coalesce(present, []), x))) AS missing,
       len(list_filter(needed, lambda x: NOT list_contains(coalesce(present, []), x))) = 0 AND layout <> 'unknown' AS ok
FROM n
