-- with: stored_rows
-- Each stored row's percentage of its view's total.
, t AS (SELECT *, sum(y) OVER (PARTITION BY snapshot_id, category, view) AS vt FROM rows)
SELECT snapshot_id, category, view, row_idx,
       CASE WHEN vt <> 0 THEN round_even((y / vt * 100) * 100, 0) / 100 END AS percentage
FROM t
