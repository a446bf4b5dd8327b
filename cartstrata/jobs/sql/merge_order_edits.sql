-- uses: valid_order_edits
SELECT * EXCLUDE (ingestion_date), false AS edited
FROM basket_orders AS o
WHERE NOT EXISTS (FROM valid_order_edits AS e WHERE e.order_id = o.order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, edited_at, edit_kind), true AS edited
FROM valid_order_edits
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY edited_at DESC, edit_id DESC) = 1
    AND edit_kind = 'upsert'
