-- with: stored_rows
-- Rows of one bar view matching 'econ' with their share of the matched total.
, m AS (
    SELECT * FROM rows
    WHERE snapshot_id = 1099511627776 AND category = 'programs' AND view = 'total-count'
      AND x IS NOT NULL AND contains(lower(x), 'econ')
),
t AS (SELECT *, sum(y) OVER () AS mt FROM m)
SELECT row_idx, x, y, details, CASE WHEN mt <> 0 THEN round_even((y / mt * 100) * 100, 0) / 100 END AS percentage FROM t
