pages AS (SELECT DISTINCT ON (src, page_idx) src, page_idx, text, tables FROM report_pages),
fired AS (
    SELECT p.src, s.view, s.trigger, s.anchor, s.skip, s.n_rows, s.label_idx, s.value_idx, s.y_name,
           min(p.page_idx) AS page_idx, arg_min(p.tables, p.page_idx) AS tables
    FROM pages p JOIN extract_specs s ON contains(p.text, s.trigger)
    GROUP BY ALL
),
anchored AS (
    SELECT *, list_position(list_transform(tables, lambda t: list_bool_or(list_transform(t, lambda r: coalesce(list_contains(r, anchor), false)))), true) AS ti
    FROM fired
),
located AS (
    SELECT *, tables[ti] AS tbl,
           list_position(list_transform(tables[ti], lambda r: coalesce(list_contains(r, anchor), false)), true) AS ri
    FROM anchored WHERE ti IS NOT NULL AND ti > 0
),
taken AS (
    SELECT *, tbl[ri + skip + 1 : ri + skip + n_rows] AS rows_taken
    FROM located WHERE ri IS NOT NULL AND ri > 0 AND len(tbl) >= ri + skip + n_rows
),
extracted AS (
    SELECT src, view, page_idx, label_idx, value_idx, y_name,
           unnest(rows_taken) AS cells, (generate_subscripts(rows_taken, 1) - 1)::INTEGER AS pos
    FROM taken
),
title AS (
    SELECT src, min(page_idx) AS title_page, arg_min(text, page_idx) AS ttext
    FROM pages WHERE contains(text, 'B.C. Baccalaureate Outcomes') GROUP BY src
),
title_line AS (
    SELECT src, title_page,
           string_split(ttext, chr(10))[coalesce(list_position(string_split(ttext, chr(10)), 'Aldermoor University'), 0) + 1] AS line
    FROM title
),
subject_text AS (
    SELECT src, title_page,
           replace(replace(CASE WHEN strpos(line, ': ') > 0 THEN line[strpos(line, ': ') + 2:] ELSE line END,
                           ', general', ''), ', other', '') AS subj
    FROM title_line
),
subjects AS (
    SELECT src, title_page,
           CASE WHEN subj IS NULL THEN NULL ELSE
             array_to_string(list_transform(regexp_extract_all(subj, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'),
               lambda w: CASE WHEN regexp_matches(w, '^[\p{Lu}\p{Ll}\p{Lt}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')
           END AS subject
    FROM subject_text
)
