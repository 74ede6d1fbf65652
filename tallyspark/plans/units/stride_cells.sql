-- with: units_tables
-- Summer, fall and spring cells of every units-table row.
SELECT src, page_idx, table_idx, row, cells[6] AS summer, cells[12] AS fall, cells[18] AS spring FROM trows
