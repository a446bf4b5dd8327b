WITH keyed AS (
    SELECT 'basket_orders' AS table_name, * FROM basket_orders WHERE order_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'products' AS table_name, * FROM products WHERE product_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'order_products_prior' AS table_name, * FROM order_products_prior
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'order_products_train' AS table_name, * FROM order_products_train
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
variants AS (SELECT * EXCLUDE (ingestion_date), count(*) AS copies FROM keyed GROUP BY ALL)
SELECT table_name, order_id, product_id, sum(copies)::BIGINT AS row_count, count(*) AS variant_count
FROM variants
GROUP BY table_name, order_id, product_id
HAVING sum(copies) > 1
