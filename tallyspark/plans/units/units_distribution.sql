-- with: units_tables
-- Students by units taken per season for every table of at least 23 rows.
SELECT r.src, r.page_idx, r.table_idx, r.row, s.season,
       CASE WHEN r.row < 20 THEN r.row::VARCHAR ELSE '20+' END AS units,
       TRY_CAST(trim(replace(r.cells[s.pos1], ',', '')) AS DOUBLE)
         * (0.01 * TRY_CAST(trim(replace(r.tbl[23][s.pos1], ',', '')) AS DOUBLE)) AS count
FROM trows r CROSS JOIN seasons s
WHERE len(r.tbl) >= 23 AND r.row <= 20
