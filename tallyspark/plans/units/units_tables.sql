pages AS (
    SELECT DISTINCT ON (src, page_idx) src, page_idx, tables
    FROM report_pages WHERE suffix(src, 'units_enrolled.pdf')
),
tabs AS (
    SELECT src, page_idx, unnest(tables) AS tbl, (generate_subscripts(tables, 1) - 1)::INTEGER AS table_idx
    FROM pages
),
trows AS (
    SELECT src, page_idx, table_idx, tbl, unnest(tbl) AS cells, (generate_subscripts(tbl, 1) - 1)::INTEGER AS row
    FROM tabs
),
seasons AS (SELECT * FROM (VALUES ('summer', 6), ('fall', 12), ('spring', 18)) s(season, pos1))
