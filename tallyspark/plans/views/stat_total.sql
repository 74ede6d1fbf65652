-- with: stored_rows
-- The total of y for every stored view.
SELECT snapshot_id, category, view, total FROM summary
