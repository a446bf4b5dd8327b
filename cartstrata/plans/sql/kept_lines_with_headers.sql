-- uses: kept_lines
SELECT kept_lines.*, user_id, order_number, order_dow, order_hour_of_day
FROM kept_lines
JOIN basket_orders USING (order_id)
