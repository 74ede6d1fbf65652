-- with: stored_rows
-- Points of one grouped view whose label matches 'econ'.
SELECT row_idx, x, y, series, unit, details FROM rows
WHERE snapshot_id = 1099511627776 AND category = 'outcomes' AND view = 'satisfaction'
  AND x IS NOT NULL AND contains(lower(x), 'econ')
