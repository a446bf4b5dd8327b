SELECT * EXCLUDE (ingestion_date), false AS edited
FROM basket_orders
ANTI JOIN (SELECT * FROM order_edits WHERE edit_kind = 'delete') USING (order_id)
