-- The stored view rows, repeats included.
SELECT snapshot_id, category, view, row_idx, x, y, series, unit, details FROM view_rows
