-- with: units_tables
-- Season percentages as counts of each table's last-row base.
SELECT r.src, r.page_idx, r.table_idx, r.row, s.season,
       TRY_CAST(trim(replace(r.cells[s.pos1], ',', '')) AS DOUBLE)
         * (0.01 * TRY_CAST(trim(replace(r.tbl[-1][s.pos1], ',', '')) AS DOUBLE)) AS count
FROM trows r CROSS JOIN seasons s
WHERE r.row < len(r.tbl) - 1
