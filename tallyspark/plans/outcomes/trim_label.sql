-- with: outcome_tables
-- Shortened label of every outcome table row with a label cell.
SELECT src, page_idx, table_idx, row_idx,
       replace(CASE WHEN strpos(cells[1], ' (full−time) ($)') > 0 THEN cells[1][1:strpos(cells[1], ' (full−time) ($)') - 1] ELSE cells[1] END,
               ' and Response Rate', '') AS label
FROM trows WHERE cells[1] IS NOT NULL
