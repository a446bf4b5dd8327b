-- uses: enrich_orders
SELECT
    department,
    aisle,
    row_number() OVER (
        PARTITION BY department, aisle ORDER BY count(*) DESC, product_id, product_name NULLS LAST
    )::INTEGER AS place,
    product_id,
    product_name,
    count(*) AS times_ordered,
    count(*) / sum(count(*)) OVER (PARTITION BY department, aisle) AS aisle_share
FROM enrich_orders
WHERE product_id IS NOT NULL
GROUP BY department, aisle, product_id, product_name
QUALIFY place <= 5
