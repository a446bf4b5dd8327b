WITH upserts AS (SELECT * FROM order_edits WHERE edit_kind = 'upsert' AND order_id IS NOT NULL)
SELECT * EXCLUDE (ingestion_date), false AS edited
FROM basket_orders ANTI JOIN upserts USING (order_id)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at, edit_kind), true
FROM upserts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY edited_at DESC, edit_id DESC) = 1
