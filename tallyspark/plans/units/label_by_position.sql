-- with: units_tables
-- Units-table rows labelled by their position.
SELECT src, page_idx, table_idx, row,
       CASE WHEN row < 20 THEN row::VARCHAR WHEN row = 20 THEN '20+' ELSE 'base' END AS label
FROM trows WHERE row <= 22 AND row <> 21
