-- with: outcome_pages
-- First page of every report containing each distinct spec trigger.
SELECT src, trigger, min(page_idx) AS page_idx FROM fired GROUP BY src, trigger
