-- The order edits that count, each once.
SELECT DISTINCT *
FROM order_edits
WHERE order_id IS NOT NULL AND edit_kind IN ('upsert', 'delete')
