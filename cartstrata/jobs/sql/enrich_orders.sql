-- uses: kept_lines
SELECT
    l.order_id, l.product_id, p.product_name, a.aisle, d.department,
    o.user_id, o.order_number, o.order_dow, o.order_hour_of_day, l.reordered
FROM kept_lines AS l
JOIN basket_orders AS o ON o.order_id = l.order_id
LEFT JOIN products AS p ON p.product_id = l.product_id
LEFT JOIN aisles AS a ON a.aisle_id = p.aisle_id
LEFT JOIN departments AS d ON d.department_id = p.department_id
