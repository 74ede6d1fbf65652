-- with: stored_rows
-- Every stored value rounded half to even at two decimals.
SELECT snapshot_id, category, view, row_idx, round_even(y * 100, 0) / 100 AS y2 FROM rows
