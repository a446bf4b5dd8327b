-- uses: landed_orders, landed_prior_lines, landed_train_lines
-- uses: landed_products, landed_aisles, landed_departments
SELECT
    feed AS table_name, order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
    days_since_prior_order, product_id, add_to_cart_order, reordered, product_name,
    aisle_id, aisle, department_id, department
FROM (
    FROM landed_orders
    UNION ALL BY NAME FROM landed_prior_lines
    UNION ALL BY NAME FROM landed_train_lines
    UNION ALL BY NAME FROM landed_products
    UNION ALL BY NAME FROM landed_aisles
    UNION ALL BY NAME FROM landed_departments
)
