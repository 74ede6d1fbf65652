-- with: intake_rows
-- Rows of the first ten blocks with each faculty's percent of its year.
, sel AS (SELECT *, sum(count) OVER (PARTITION BY src, block_year) AS yt FROM ended WHERE block < 10)
SELECT src, row_idx, block_year AS fiscal_year, faculty, count,
       CASE WHEN count IS NOT NULL AND yt <> 0 THEN round_even((count / yt * 100) * 100, 0) / 100 END AS percent
FROM sel
