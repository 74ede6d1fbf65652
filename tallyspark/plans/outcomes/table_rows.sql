-- Every table row of every distinct report page.
WITH pages AS (SELECT DISTINCT ON (src, page_idx) src, page_idx, tables FROM report_pages),
tabs AS (SELECT src, page_idx, unnest(tables) AS tbl, (generate_subscripts(tables, 1) - 1)::INTEGER AS table_idx FROM pages)
SELECT src, page_idx, table_idx, (generate_subscripts(tbl, 1) - 1)::INTEGER AS row_idx, unnest(tbl) AS cells, len(unnest(tbl))::INTEGER AS n_cells
FROM tabs
