-- with: outcome_pages
-- Fired page and report subject of every report and spec.
SELECT f.src, f.view, f.page_idx,
       CASE WHEN s.title_page IS NOT NULL AND s.title_page <= f.page_idx THEN s.subject ELSE '' END AS subject
FROM fired f LEFT JOIN subjects s USING (src)
