-- uses: enrich_orders
SELECT
    order_dow,
    order_hour_of_day,
    count(product_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS shopper_count,
    avg(reordered) AS reorder_rate
FROM enrich_orders
GROUP BY order_dow, order_hour_of_day
