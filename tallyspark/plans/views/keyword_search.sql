-- with: stored_rows
-- Stored rows whose label contains 'ECON', ignoring case.
SELECT snapshot_id, category, view, row_idx, x FROM rows WHERE x IS NOT NULL AND contains(lower(x), lower('ECON'))
