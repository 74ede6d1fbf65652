-- Slug and display label of every extraction spec.
WITH s AS (SELECT view, replace(lower(view), '_', '-') AS slug FROM extract_specs)
SELECT view, slug,
       array_to_string(list_transform(regexp_extract_all(replace(slug, '-', ' '), '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
         lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS label
FROM s
