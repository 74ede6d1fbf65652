-- with: intake_rows
-- Rows of every ended year block with the block number and year.
SELECT src, row_idx, block, block_year AS fiscal_year, faculty, count FROM ended
