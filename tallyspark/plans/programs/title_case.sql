-- with: program_rows
-- Every distinct program label with its Python-style title case.
, l AS (SELECT DISTINCT program AS label FROM raw_rows WHERE program IS NOT NULL)
SELECT label,
       array_to_string(list_transform(regexp_extract_all(label, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
         lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '') AS titled
FROM l
