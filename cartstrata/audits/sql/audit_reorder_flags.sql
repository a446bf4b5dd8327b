-- uses: enrich_orders
SELECT DISTINCT
    user_id, order_id, order_number, product_id, reordered,
    (rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) > 1)::INTEGER
        AS expected_flag
FROM enrich_orders
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_number IS NOT NULL
QUALIFY reordered <> expected_flag
