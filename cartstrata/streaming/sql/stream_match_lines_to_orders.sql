SELECT
    l.order_id,
    l.product_id,
    l.add_to_cart_order,
    l.ingestion_date AS line_ingested_at,
    o.order_id IS NOT NULL AS "matched",
    o.user_id,
    o.ingestion_date AS order_ingested_at
FROM order_products_prior AS l
LEFT JOIN basket_orders AS o
    ON o.order_id = l.order_id
    AND o.ingestion_date >= l.ingestion_date - INTERVAL 48 HOURS
    AND o.ingestion_date <= l.ingestion_date + INTERVAL 48 HOURS
