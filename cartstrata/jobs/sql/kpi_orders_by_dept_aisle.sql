-- uses: enrich_orders
SELECT
    department,
    aisle,
    count(product_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count
FROM enrich_orders
GROUP BY department, aisle
