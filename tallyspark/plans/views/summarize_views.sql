-- with: stored_rows
-- Summary of the rows matching 'a' in every stored bar view.
, m AS (
    SELECT r.* FROM rows r JOIN (SELECT DISTINCT snapshot_id, category, view FROM cat WHERE kind = 'bar') b
      USING (snapshot_id, category, view)
    WHERE r.x IS NOT NULL AND contains(lower(r.x), 'a')
),
mh AS (SELECT snapshot_id, category, view, y, count(*) AS cnt FROM m GROUP BY ALL),
mt AS (SELECT snapshot_id, category, view, max(cnt) FILTER (WHERE y IS NOT NULL) AS max_cnt FROM mh GROUP BY ALL),
mm AS (
    SELECT h.snapshot_id, h.category, h.view, count(*) AS n_modes, string_agg(printf('%.2f', h.y), ', ' ORDER BY h.y) AS txt
    FROM mh h JOIN mt t USING (snapshot_id, category, view) WHERE h.y IS NOT NULL AND h.cnt = t.max_cnt GROUP BY ALL
),
ms AS (
    SELECT snapshot_id, category, view, count(*) AS n_rows,
           round_even(coalesce(sum(y), 0) * 100, 0) / 100 AS total,
           round_even(avg(y) * 100, 0) / 100 AS mean,
           round_even(median(y) * 100, 0) / 100 AS median
    FROM m GROUP BY ALL
)
SELECT s.snapshot_id, s.category, s.view, s.n_rows, s.total, s.mean, s.median,
       CASE WHEN mm.n_modes IS NULL OR mm.n_modes = s.n_rows THEN 'None' ELSE mm.txt END AS modes
FROM ms s LEFT JOIN mm USING (snapshot_id, category, view)
