-- Line after the first line equal to the institution marker, for every page with text.
WITH pages AS (SELECT DISTINCT ON (src, page_idx) src, page_idx, text FROM report_pages WHERE text IS NOT NULL)
SELECT src, page_idx,
       string_split(text, chr(10))[coalesce(list_position(string_split(text, chr(10)), 'Aldermoor University'), 0) + 1] AS line
FROM pages
