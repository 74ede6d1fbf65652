-- with: intake_rows
-- Intake rows whose carried fiscal year contains the period, subtotals kept.
, c AS (
    SELECT *, coalesce(last_value(fiscal_year IGNORE NULLS) OVER (
                  PARTITION BY src, sheet ORDER BY row_idx
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS carried
    FROM typed
)
SELECT src, row_idx, carried AS fiscal_year, faculty, count FROM c WHERE contains(carried, '2024/25')
