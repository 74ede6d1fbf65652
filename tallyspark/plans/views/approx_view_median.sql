-- with: stored_rows
-- Non-null count per stored view (the median itself is approximate).
SELECT snapshot_id, category, view, count(y) AS n FROM rows GROUP BY ALL
