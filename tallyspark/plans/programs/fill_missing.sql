-- with: program_rows
-- Program body rows with missing measures read as 0.
SELECT src, row_idx, faculty, program,
       coalesce(men, 0) AS men, coalesce(women, 0) AS women, coalesce(not_reported, 0) AS not_reported
FROM typed
