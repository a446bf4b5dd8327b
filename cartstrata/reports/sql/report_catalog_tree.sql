-- uses: enrich_orders
SELECT
    (3 - grouping(department) - grouping(aisle) - grouping(product_name))::INTEGER AS depth,
    department,
    aisle,
    product_name,
    count(product_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT product_id) AS product_count
FROM enrich_orders
GROUP BY ROLLUP (department, aisle, product_name)
HAVING count(*) > 0
