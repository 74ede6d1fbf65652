-- with: program_rows
-- Faculty label carried down each program sheet.
SELECT src, row_idx, faculty_filled AS faculty FROM typed
