-- with: outcome_pages
-- Raw label and value cells taken after each spec's anchor.
SELECT src, view, pos, cells[label_idx + 1] AS label, cells[value_idx + 1] AS value FROM extracted
