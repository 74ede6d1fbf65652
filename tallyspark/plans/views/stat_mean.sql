-- with: stored_rows
-- The mean of y for every stored view.
SELECT snapshot_id, category, view, mean FROM summary
