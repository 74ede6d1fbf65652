-- with: stored_rows
-- Position of every stored row in its view sorted by y, x and row_idx.
SELECT snapshot_id, category, view, row_idx,
       row_number() OVER (PARTITION BY snapshot_id, category, view
                          ORDER BY y ASC NULLS LAST, x COLLATE C ASC NULLS LAST, row_idx)::INTEGER AS pos
FROM rows
