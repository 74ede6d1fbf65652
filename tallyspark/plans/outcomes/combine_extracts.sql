-- with: outcome_pages
-- Per metric view with extracted rows: label, reports and rows.
SELECT view,
       array_to_string(list_transform(regexp_extract_all(replace(view, '-', ' '), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
         lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS label,
       count(DISTINCT src) AS n_reports, count(*) AS n_rows
FROM extracted GROUP BY view
