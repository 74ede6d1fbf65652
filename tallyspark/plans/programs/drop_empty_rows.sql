-- with: program_rows
-- Program body rows that hold at least one gender measure.
SELECT src, row_idx, men, women, not_reported FROM typed
WHERE men IS NOT NULL OR women IS NOT NULL OR not_reported IS NOT NULL
