-- with: outcome_pages
-- Clean subject of every title page.
, tp AS (SELECT src, page_idx, text FROM pages WHERE contains(text, 'B.C. Baccalaureate Outcomes')),
tl AS (
    SELECT src, page_idx,
           string_split(text, chr(10))[coalesce(list_position(string_split(text, chr(10)), 'Aldermoor University'), 0) + 1] AS line
    FROM tp
),
ts AS (
    SELECT src, page_idx,
           replace(replace(CASE WHEN strpos(line, ': ') > 0 THEN line[strpos(line, ': ') + 2:] ELSE line END,
                           ', general', ''), ', other', '') AS subj
    FROM tl
)
SELECT src, page_idx,
       CASE WHEN subj IS NULL THEN NULL ELSE
         array_to_string(list_transform(regexp_extract_all(subj, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
           lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')
       END AS subject
FROM ts
