-- with: outcome_tables
-- Cell 2 of every outcome table row as a number, '%' tables marked.
SELECT src, page_idx, table_idx, row_idx,
       TRY_CAST(trim(CASE WHEN has_pct THEN regexp_replace(cells[3], '%+$', '') ELSE cells[3] END) AS DOUBLE) AS value,
       CASE WHEN has_pct THEN '%' END AS unit
FROM trows
