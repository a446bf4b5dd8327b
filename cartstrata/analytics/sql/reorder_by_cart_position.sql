-- uses: kept_lines
SELECT add_to_cart_order, count(*) AS line_count, avg(reordered) AS reorder_rate
FROM kept_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY add_to_cart_order
