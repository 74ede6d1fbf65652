-- with: age_rows
-- Total, mean, median and modes of per-age headcounts per workbook.
, d AS (SELECT src, coalesce(count_n, 0)::DOUBLE AS y FROM kept),
hist AS (SELECT src, y, count(*) AS cnt FROM d GROUP BY ALL),
agg AS (SELECT src, max(cnt) FILTER (WHERE y IS NOT NULL) AS max_cnt FROM hist GROUP BY ALL),
modes AS (
    SELECT h.src, count(*) AS n_modes, string_agg(printf('%.2f', h.y), ', ' ORDER BY h.y) AS txt
    FROM hist h JOIN agg a USING (src) WHERE h.y IS NOT NULL AND h.cnt = a.max_cnt GROUP BY ALL
),
stats AS (
    SELECT src, count(*) AS n_rows,
           round_even(coalesce(sum(y), 0) * 100, 0) / 100 AS total,
           round_even(avg(y) * 100, 0) / 100 AS mean,
           round_even(median(y) * 100, 0) / 100 AS median
    FROM d GROUP BY ALL
)
SELECT s.src, s.n_rows, s.total, s.mean, s.median,
       CASE WHEN m.n_modes IS NULL OR m.n_modes = s.n_rows THEN 'None' ELSE m.txt END AS modes
FROM stats s LEFT JOIN modes m USING (src)
