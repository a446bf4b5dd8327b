-- The stream ends where the batch job does.
-- uses: merge_order_edits
SELECT * FROM merge_order_edits
