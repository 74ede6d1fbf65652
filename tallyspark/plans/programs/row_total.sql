-- with: program_rows
-- Each program body row's total headcount.
SELECT src, row_idx, coalesce(men, 0) + coalesce(women, 0) + coalesce(not_reported, 0) AS total FROM typed
