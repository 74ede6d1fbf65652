-- with: stored_rows
-- Answers to every logged view request.
, req AS (SELECT DISTINCT ON (request_id) * FROM view_requests),
firsts AS (SELECT snapshot_id, category, arg_min(view, view_pos) AS first_view FROM cat GROUP BY ALL),
resolved AS (
    SELECT q.request_id, q.snapshot_id, q.category,
           CASE WHEN q.view IS NULL THEN NULL ELSE q.keyword END AS kw,
           c.view AS rview, c.kind
    FROM req q
    LEFT JOIN firsts f ON q.snapshot_id = f.snapshot_id AND q.category = f.category
    LEFT JOIN cat c ON q.snapshot_id = c.snapshot_id AND q.category = c.category
                   AND c.view = coalesce(q.view, f.first_view)
),
m AS (
    SELECT q.request_id, r.y
    FROM resolved q JOIN rows r
      ON r.snapshot_id = q.snapshot_id AND r.category = q.category AND r.view = q.rview
    WHERE q.kw IS NULL OR q.kw = '' OR (r.x IS NOT NULL AND contains(lower(r.x), lower(q.kw)))
),
mh AS (SELECT request_id, y, count(*) AS cnt FROM m GROUP BY ALL),
mt AS (SELECT request_id, max(cnt) FILTER (WHERE y IS NOT NULL) AS max_cnt FROM mh GROUP BY ALL),
mm AS (
    SELECT h.request_id, count(*) AS n_modes, string_agg(printf('%.2f', h.y), ', ' ORDER BY h.y) AS txt
    FROM mh h JOIN mt t USING (request_id) WHERE h.y IS NOT NULL AND h.cnt = t.max_cnt GROUP BY ALL
),
ms AS (
    SELECT request_id, count(*) AS n_rows,
           round_even(coalesce(sum(y), 0) * 100, 0) / 100 AS total,
           round_even(avg(y) * 100, 0) / 100 AS mean,
           round_even(median(y) * 100, 0) / 100 AS median
    FROM m GROUP BY ALL
)
SELECT q.request_id, q.rview AS view, q.kind, coalesce(s.n_rows, 0) AS n_rows,
       CASE WHEN q.kind = 'bar' THEN s.total END AS total,
       CASE WHEN q.kind = 'bar' THEN s.mean END AS mean,
       CASE WHEN q.kind = 'bar' THEN s.median END AS median,
       CASE WHEN q.kind = 'bar' AND s.n_rows IS NOT NULL THEN
            CASE WHEN mm.n_modes IS NULL OR mm.n_modes = s.n_rows THEN 'None' ELSE mm.txt END END AS modes
FROM resolved q LEFT JOIN ms s USING (request_id) LEFT JOIN mm USING (request_id)
