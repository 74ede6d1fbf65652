cells AS (
    SELECT DISTINCT src, sheet, row_idx, col_idx, value
    FROM sheet_cells
    WHERE sheet = 'pivot table by gender' AND row_idx >= 11
),
header AS (
    SELECT src, sheet,
           min(CASE WHEN value = 'Faculty' THEN col_idx END) AS c_faculty,
           min(CASE WHEN value = 'Program' THEN col_idx END) AS c_program,
           min(CASE WHEN value = 'Men' THEN col_idx END) AS c_men,
           min(CASE WHEN value = 'Women' THEN col_idx END) AS c_women,
           min(CASE WHEN value = 'Not reported' THEN col_idx END) AS c_nr
    FROM cells WHERE row_idx = 11 GROUP BY src, sheet
),
raw_rows AS (
    SELECT c.src, c.sheet, c.row_idx,
           max(CASE WHEN c.col_idx = h.c_faculty THEN c.value END) AS faculty,
           max(CASE WHEN c.col_idx = h.c_program THEN c.value END) AS program,
           max(CASE WHEN c.col_idx = h.c_men THEN c.value END) AS men_t,
           max(CASE WHEN c.col_idx = h.c_women THEN c.value END) AS women_t,
           max(CASE WHEN c.col_idx = h.c_nr THEN c.value END) AS nr_t
    FROM cells c LEFT JOIN header h USING (src, sheet)
    WHERE c.row_idx > 11
    GROUP BY c.src, c.sheet, c.row_idx
),
typed AS (
    SELECT src, sheet, row_idx, faculty, program,
           CASE WHEN TRY_CAST(trim(men_t) AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(trim(men_t) AS DOUBLE) AS BIGINT) END AS men,
           CASE WHEN TRY_CAST(trim(women_t) AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(trim(women_t) AS DOUBLE) AS BIGINT) END AS women,
           CASE WHEN TRY_CAST(trim(nr_t) AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST(trim(nr_t) AS DOUBLE) AS BIGINT) END AS not_reported,
           last_value(faculty IGNORE NULLS) OVER (
               PARTITION BY src, sheet ORDER BY row_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS faculty_filled
    FROM raw_rows
),
clean AS (
    SELECT src, row_idx, faculty_filled AS faculty, program,
           coalesce(men, 0) AS men, coalesce(women, 0) AS women, coalesce(not_reported, 0) AS not_reported,
           coalesce(men, 0) + coalesce(women, 0) + coalesce(not_reported, 0) AS total
    FROM typed
    WHERE (men IS NOT NULL OR women IS NOT NULL OR not_reported IS NOT NULL)
      AND (faculty_filled IS NULL OR NOT contains(faculty_filled, 'Total'))
)
