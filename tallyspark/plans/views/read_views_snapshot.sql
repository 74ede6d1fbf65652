-- with: stored_rows
-- Stored rows with their catalog metadata.
SELECT r.snapshot_id, r.category, r.view, r.row_idx, r.x, r.y, r.series, r.unit, r.details,
       c.kind, c.x_name, c.y_name, c.series_name, c.category_pos, c.view_pos,
       coalesce(c.detail_columns, []::VARCHAR[]) AS detail_columns
FROM rows r JOIN cat c USING (snapshot_id, category, view)
