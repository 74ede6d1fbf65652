-- with: age_rows
-- Age-sheet rows with a whole-number age of kind int up to 90.
SELECT src, row_idx, age FROM kept
