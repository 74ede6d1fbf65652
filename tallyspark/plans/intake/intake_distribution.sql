-- with: intake_rows
-- New undergraduates by faculty for fiscal year 2024/25 from the first ten blocks.
, sel AS (SELECT * FROM ended WHERE block < 10 AND contains(block_year, '2024/25'))
SELECT src, row_idx, faculty, count,
       row_number() OVER (PARTITION BY src ORDER BY count NULLS LAST, faculty NULLS LAST, row_idx)::INTEGER AS pos
FROM sel
