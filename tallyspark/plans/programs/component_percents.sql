-- with: program_rows
-- Gender percentages of each program body row's total.
, t AS (
    SELECT src, row_idx, coalesce(men, 0) AS m, coalesce(women, 0) AS w, coalesce(not_reported, 0) AS n,
           coalesce(men, 0) + coalesce(women, 0) + coalesce(not_reported, 0) AS total
    FROM typed
)
SELECT src, row_idx, total,
       CASE WHEN total <> 0 THEN round_even((m / total * 100) * 100, 0) / 100 END AS men_pct,
       CASE WHEN total <> 0 THEN round_even((w / total * 100) * 100, 0) / 100 END AS women_pct,
       CASE WHEN total <> 0 THEN round_even((n / total * 100) * 100, 0) / 100 END AS not_reported_pct
FROM t
