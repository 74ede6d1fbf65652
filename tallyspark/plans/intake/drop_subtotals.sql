-- with: intake_rows
-- Intake rows whose own fiscal-year label is not a subtotal.
SELECT src, row_idx, fiscal_year, faculty, count FROM typed
WHERE fiscal_year IS NULL OR NOT contains(fiscal_year, 'Total')
