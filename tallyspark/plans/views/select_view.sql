-- with: stored_rows
-- Rows of the first programs view of snapshot 1099511627776.
, chosen AS (
    SELECT arg_min(view, view_pos) AS view FROM cat
    WHERE snapshot_id = 1099511627776 AND category = 'programs'
)
SELECT r.view, r.row_idx, r.x, r.y, r.series, r.unit, r.details
FROM rows r JOIN chosen c ON r.view = c.view
WHERE r.snapshot_id = 1099511627776 AND r.category = 'programs'
