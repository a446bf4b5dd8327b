SELECT * FROM basket_orders WHERE order_id IS NOT NULL
