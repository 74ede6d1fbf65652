rows AS (SELECT DISTINCT ON (snapshot_id, category, view, row_idx) * FROM view_rows),
cat AS (SELECT DISTINCT ON (snapshot_id, category, view) * FROM view_catalog),
hist AS (SELECT snapshot_id, category, view, y, count(*) AS cnt FROM rows GROUP BY ALL),
mode_top AS (
    SELECT snapshot_id, category, view, max(cnt) FILTER (WHERE y IS NOT NULL) AS max_cnt, sum(cnt) AS n_rows
    FROM hist GROUP BY ALL
),
modes AS (
    SELECT h.snapshot_id, h.category, h.view, count(*) AS n_modes,
           string_agg(printf('%.2f', h.y), ', ' ORDER BY h.y) AS txt
    FROM hist h JOIN mode_top t USING (snapshot_id, category, view)
    WHERE h.y IS NOT NULL AND h.cnt = t.max_cnt GROUP BY ALL
),
stats AS (
    SELECT r.snapshot_id, r.category, r.view, count(*) AS n_rows,
           round_even(coalesce(sum(r.y), 0) * 100, 0) / 100 AS total,
           round_even(avg(r.y) * 100, 0) / 100 AS mean,
           round_even(median(r.y) * 100, 0) / 100 AS median
    FROM rows r GROUP BY ALL
),
summary AS (
    SELECT s.*, CASE WHEN m.n_modes IS NULL OR m.n_modes = s.n_rows THEN 'None' ELSE m.txt END AS modes
    FROM stats s LEFT JOIN modes m USING (snapshot_id, category, view)
)
