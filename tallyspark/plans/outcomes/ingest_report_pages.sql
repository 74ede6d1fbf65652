-- One row per distinct report page.
SELECT DISTINCT ON (src, page_idx) src, page_idx, text, tables, ingested_at FROM report_pages
