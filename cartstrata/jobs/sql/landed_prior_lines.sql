-- The rows that the files of order_products_prior give.
-- uses: landed_fields
SELECT
    longs[1] AS order_id,
    longs[2] AS product_id,
    ints[3] AS add_to_cart_order,
    ints[4] AS reordered,
    feed,
    file_name,
    NULL::TIMESTAMP AS ingestion_date
FROM landed_fields
WHERE feed = 'order_products_prior'
