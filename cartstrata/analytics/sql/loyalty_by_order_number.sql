-- uses: enrich_orders
SELECT
    1::BIGINT << (length(bin(order_number)) - 1) AS from_order,
    count(DISTINCT user_id) AS shopper_count,
    count(DISTINCT order_id) AS order_count,
    count(product_id) / count(DISTINCT order_id) AS lines_per_order,
    avg(reordered) AS reorder_rate
FROM enrich_orders
WHERE order_number >= 1
GROUP BY from_order
