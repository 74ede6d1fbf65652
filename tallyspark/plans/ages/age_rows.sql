cells AS (
    SELECT DISTINCT src, sheet, row_idx, col_idx, value, kind
    FROM sheet_cells
    WHERE sheet = 'pivot table' AND row_idx >= 8
),
header AS (
    SELECT src, sheet,
           min(CASE WHEN value = 'Age' THEN col_idx END) AS c_age,
           min(CASE WHEN value = '2023' THEN col_idx END) AS c_count
    FROM cells WHERE row_idx = 8 GROUP BY src, sheet
    HAVING min(CASE WHEN value = 'Age' THEN col_idx END) = 0
),
raw_rows AS (
    SELECT c.src, c.sheet, c.row_idx,
           max(CASE WHEN c.col_idx = h.c_age THEN c.value END) AS age_t,
           max(CASE WHEN c.col_idx = h.c_age THEN c.kind END) AS age_kind,
           max(CASE WHEN c.col_idx = h.c_count THEN c.value END) AS count_t
    FROM cells c JOIN header h USING (src, sheet)
    WHERE c.row_idx > 8
    GROUP BY c.src, c.sheet, c.row_idx
),
kept AS (
    SELECT src, row_idx,
           TRY_CAST(TRY_CAST(trim(age_t) AS DOUBLE) AS BIGINT) AS age,
           CASE WHEN TRY_CAST(trim(count_t) AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(trim(count_t) AS DOUBLE) AS BIGINT) END AS count_n
    FROM raw_rows
    WHERE age_kind = 'int' AND TRY_CAST(trim(age_t) AS DOUBLE) % 1 = 0 AND TRY_CAST(trim(age_t) AS DOUBLE) <= 90
)
