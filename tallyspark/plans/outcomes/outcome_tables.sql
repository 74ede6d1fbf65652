pages AS (
    SELECT DISTINCT ON (src, page_idx) src, page_idx, tables
    FROM report_pages WHERE starts_with(src, 'outcomes/')
),
tabs AS (
    SELECT src, page_idx, unnest(tables) AS tbl, (generate_subscripts(tables, 1) - 1)::INTEGER AS table_idx
    FROM pages
),
trows AS (
    SELECT src, page_idx, table_idx,
           coalesce(list_bool_or(list_transform(tbl, lambda r: coalesce(contains(r[3], '%'), false))), false) AS has_pct,
           unnest(tbl) AS cells, (generate_subscripts(tbl, 1) - 1)::INTEGER AS row_idx
    FROM tabs
)
