-- uses: sales_before_october_2024 AS shop_sales, orders_before_october_2024 AS basket_orders
-- uses: lines_before_october_2024 AS order_products_prior, golden_rows
SELECT * FROM golden_rows
