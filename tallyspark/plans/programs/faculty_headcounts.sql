-- with: program_rows
-- Faculty sums per workbook with gender percentages and ascending ranks.
, f AS (
    SELECT src, faculty, sum(total)::BIGINT AS total, sum(men)::BIGINT AS men,
           sum(women)::BIGINT AS women, sum(not_reported)::BIGINT AS not_reported
    FROM clean GROUP BY src, faculty
)
SELECT src, faculty, total, men, women, not_reported,
       CASE WHEN total <> 0 THEN round_even((men / total * 100) * 100, 0) / 100 END AS men_pct,
       CASE WHEN total <> 0 THEN round_even((women / total * 100) * 100, 0) / 100 END AS women_pct,
       CASE WHEN total <> 0 THEN round_even((not_reported / total * 100) * 100, 0) / 100 END AS not_reported_pct,
       row_number() OVER (PARTITION BY src ORDER BY total, faculty NULLS LAST)::INTEGER AS total_pos,
       row_number() OVER (PARTITION BY src ORDER BY men, faculty NULLS LAST)::INTEGER AS men_pos,
       row_number() OVER (PARTITION BY src ORDER BY women, faculty NULLS LAST)::INTEGER AS women_pos
FROM f
