-- with: stored_rows
-- The modes of y for every stored view.
SELECT snapshot_id, category, view, modes FROM summary
