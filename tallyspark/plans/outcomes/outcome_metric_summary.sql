-- with: outcome_pages
-- Per metric view and label across reports: reports, values, mean and median.
, vals AS (
    SELECT e.*, replace(cells[value_idx + 1], ',', '') AS v, cells[label_idx + 1] AS l FROM extracted e
),
m AS (
    SELECT src, view,
           replace(CASE WHEN strpos(l, ' (full−time) ($)') > 0 THEN l[1:strpos(l, ' (full−time) ($)') - 1] ELSE l END,
                   ' and Response Rate', '') AS label,
           TRY_CAST(trim(CASE WHEN y_name = 'Percentage' THEN regexp_replace(v, '%+$', '') ELSE v END) AS DOUBLE) AS value
    FROM vals
)
SELECT view, label, count(DISTINCT src) AS n_reports, count(value) AS n_values,
       round_even(avg(value) * 100, 0) / 100 AS mean, round_even(median(value) * 100, 0) / 100 AS median
FROM m GROUP BY view, label
