-- with: program_rows
-- Total, mean, median and modes of program totals per workbook and faculty.
, hist AS (SELECT src, faculty, total::DOUBLE AS y, count(*) AS cnt FROM clean GROUP BY ALL),
agg AS (SELECT src, faculty, sum(cnt) AS n_rows, max(cnt) FILTER (WHERE y IS NOT NULL) AS max_cnt FROM hist GROUP BY ALL),
modes AS (
    SELECT h.src, h.faculty, count(*) AS n_modes, string_agg(printf('%.2f', h.y), ', ' ORDER BY h.y) AS txt
    FROM hist h JOIN agg a ON h.src = a.src AND h.faculty IS NOT DISTINCT FROM a.faculty
    WHERE h.y IS NOT NULL AND h.cnt = a.max_cnt GROUP BY ALL
),
stats AS (
    SELECT src, faculty, count(*) AS n_rows,
           round_even(coalesce(sum(total::DOUBLE), 0) * 100, 0) / 100 AS total,
           round_even(avg(total::DOUBLE) * 100, 0) / 100 AS mean,
           round_even(median(total::DOUBLE) * 100, 0) / 100 AS median
    FROM clean GROUP BY ALL
)
SELECT s.src, s.faculty, s.n_rows, s.total, s.mean, s.median,
       CASE WHEN m.n_modes IS NULL OR m.n_modes = s.n_rows THEN 'None' ELSE m.txt END AS modes
FROM stats s LEFT JOIN modes m ON s.src = m.src AND s.faculty IS NOT DISTINCT FROM m.faculty
