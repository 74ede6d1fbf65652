-- with: intake_rows
-- The first ten ended blocks of each intake sheet with their size.
, ends AS (SELECT src, block, year AS fiscal_year FROM blocks WHERE is_end AND block < 10),
sizes AS (SELECT src, block, count(*) AS n FROM ended WHERE block < 10 GROUP BY ALL)
SELECT e.src, e.block, e.fiscal_year, coalesce(s.n, 0) AS n_rows
FROM ends e LEFT JOIN sizes s USING (src, block)
