-- with: outcome_pages
-- The survey metrics of every report with labels, values, units and subject.
, vals AS (
    SELECT e.*, replace(cells[value_idx + 1], ',', '') AS v, cells[label_idx + 1] AS l FROM extracted e
)
SELECT v.src, v.view, v.pos,
       CASE WHEN s.title_page IS NOT NULL AND s.title_page <= v.page_idx THEN s.subject ELSE '' END AS subject,
       replace(CASE WHEN strpos(l, ' (full−time) ($)') > 0 THEN l[1:strpos(l, ' (full−time) ($)') - 1] ELSE l END,
               ' and Response Rate', '') AS label,
       TRY_CAST(trim(CASE WHEN y_name = 'Percentage' THEN regexp_replace(v, '%+$', '') ELSE v END) AS DOUBLE) AS value,
       CASE WHEN y_name = 'Percentage' THEN '%' END AS unit
FROM vals v LEFT JOIN subjects s USING (src)
