-- with: age_rows
-- Headcount by single year of age for the 2023 census column.
SELECT src, row_idx, age, coalesce(count_n, 0) AS count FROM kept
