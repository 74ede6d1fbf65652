-- with: outcome_tables
-- Cell 1 of every outcome table row read as a formatted number.
SELECT src, page_idx, table_idx, row_idx, TRY_CAST(trim(replace(cells[2], ',', '')) AS DOUBLE) AS number FROM trows
