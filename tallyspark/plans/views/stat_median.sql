-- with: stored_rows
-- The median of y for every stored view.
SELECT snapshot_id, category, view, median FROM summary
