-- with: program_rows
-- Each program row's percentage of its faculty's total in the same workbook.
, s AS (SELECT *, sum(total) OVER (PARTITION BY src, faculty) AS g FROM clean)
SELECT src, row_idx, faculty, total,
       CASE WHEN g <> 0 THEN round_even((total / g * 100) * 100, 0) / 100 END AS share
FROM s
