-- with: program_rows
-- Cleaned program rows of every program-by-gender sheet.
SELECT src, row_idx, faculty, program, men, women, not_reported, total FROM clean
