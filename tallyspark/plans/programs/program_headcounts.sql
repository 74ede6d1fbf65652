-- with: program_rows
-- Program rows with gender percentages and ascending ranks per workbook.
SELECT src, row_idx, program, total, men, women, not_reported,
       CASE WHEN total <> 0 THEN round_even((men / total * 100) * 100, 0) / 100 END AS men_pct,
       CASE WHEN total <> 0 THEN round_even((women / total * 100) * 100, 0) / 100 END AS women_pct,
       CASE WHEN total <> 0 THEN round_even((not_reported / total * 100) * 100, 0) / 100 END AS not_reported_pct,
       row_number() OVER (PARTITION BY src ORDER BY total, program NULLS LAST, row_idx)::INTEGER AS total_pos,
       row_number() OVER (PARTITION BY src ORDER BY men, program NULLS LAST, row_idx)::INTEGER AS men_pos,
       row_number() OVER (PARTITION BY src ORDER BY women, program NULLS LAST, row_idx)::INTEGER AS women_pos
FROM clean
