-- uses: landed_sales AS shop_sales, landed_orders AS basket_orders
-- uses: landed_prior_lines AS order_products_prior, landed_products AS products
-- uses: landed_aisles AS aisles, landed_departments AS departments
-- uses: golden_rows
SELECT * FROM golden_rows
