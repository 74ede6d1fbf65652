cells AS (
    SELECT DISTINCT src, sheet, row_idx, col_idx, value
    FROM sheet_cells
    WHERE sheet = 'pivot table' AND row_idx >= 8
),
header AS (
    SELECT src, sheet,
           min(CASE WHEN value = 'Fiscal Year' THEN col_idx END) AS c_fy,
           min(CASE WHEN value = 'Faculty' THEN col_idx END) AS c_fac,
           min(CASE WHEN value = ' Grand Total' THEN col_idx END) AS c_cnt
    FROM cells WHERE row_idx = 8 GROUP BY src, sheet
    HAVING c_fy IS NOT NULL AND c_fac IS NOT NULL AND c_cnt IS NOT NULL
),
raw_rows AS (
    SELECT c.src, c.sheet, c.row_idx,
           max(CASE WHEN c.col_idx = h.c_fy THEN c.value END) AS fiscal_year,
           max(CASE WHEN c.col_idx = h.c_fac THEN c.value END) AS faculty,
           max(CASE WHEN c.col_idx = h.c_cnt THEN c.value END) AS count_t
    FROM cells c JOIN header h USING (src, sheet)
    WHERE c.row_idx > 8
    GROUP BY c.src, c.sheet, c.row_idx
),
typed AS (
    SELECT src, sheet, row_idx, fiscal_year, faculty,
           CASE WHEN TRY_CAST(trim(count_t) AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(trim(count_t) AS DOUBLE) AS BIGINT) END AS count
    FROM raw_rows
),
kept AS (
    SELECT *, coalesce(last_value(fiscal_year IGNORE NULLS) OVER (
                  PARTITION BY src, sheet ORDER BY row_idx
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS year,
           coalesce(faculty = 'Unspecified', false) AS is_end
    FROM typed
    WHERE fiscal_year IS NULL OR NOT contains(fiscal_year, 'Total')
),
blocks AS (
    SELECT *,
           coalesce(sum(is_end::INTEGER) OVER (
               PARTITION BY src, sheet ORDER BY row_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INTEGER AS block,
           first_value(CASE WHEN is_end THEN year END IGNORE NULLS) OVER (
               PARTITION BY src, sheet ORDER BY row_idx
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS block_year
    FROM kept
),
ended AS (SELECT * FROM blocks WHERE NOT is_end AND block_year IS NOT NULL)
