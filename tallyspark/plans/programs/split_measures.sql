-- with: program_rows
-- Program rows in long form, one row per count view.
SELECT src, row_idx, 'total-count' AS view, program AS x, total::DOUBLE AS y FROM clean
UNION ALL SELECT src, row_idx, 'men-count', program, men::DOUBLE FROM clean
UNION ALL SELECT src, row_idx, 'women-count', program, women::DOUBLE FROM clean
