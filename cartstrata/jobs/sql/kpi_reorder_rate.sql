-- uses: enrich_orders
SELECT
    product_id,
    product_name,
    count(*) AS times_ordered,
    sign(sum(reordered))
        * ((2000 * abs(sum(reordered)) + count(reordered)) // nullif(2 * count(reordered), 0))
        / 1000 AS reorder_rate
FROM enrich_orders
GROUP BY product_id, product_name
HAVING count(*) >= 10
