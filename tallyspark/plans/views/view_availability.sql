-- with: stored_rows
-- Every catalogued view with data and search availability for 'econ'.
, c AS (
    SELECT snapshot_id, category, view, count(*) AS n,
           count(*) FILTER (WHERE x IS NOT NULL AND contains(lower(x), 'econ')) AS matched
    FROM rows GROUP BY ALL
)
SELECT v.snapshot_id, v.category, v.view, v.category_pos, v.view_pos, v.kind,
       coalesce(c.n > 0, false) AS has_data, coalesce(c.matched, 0) AS n_matched,
       coalesce(c.matched, 0) > 0 AND v.kind = 'bar' AS can_summarize
FROM view_catalog v LEFT JOIN c USING (snapshot_id, category, view)
