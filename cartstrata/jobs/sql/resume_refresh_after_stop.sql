-- uses: landed_train_lines AS order_products_train
-- uses: landed_sales AS shop_sales, landed_orders AS basket_orders
-- uses: landed_prior_lines AS order_products_prior, landed_products AS products
-- uses: landed_aisles AS aisles, landed_departments AS departments
-- uses: clean_sales, enrich_orders
-- uses: kpi_sales_by_category, kpi_orders_by_dept_aisle, kpi_reorder_rate
SELECT 'bronze' AS layer, 'shop_sales' AS table_name, count(*) AS row_count FROM shop_sales
UNION ALL SELECT 'bronze', 'basket_orders', count(*) FROM basket_orders
UNION ALL SELECT 'bronze', 'order_products_prior', count(*) FROM order_products_prior
UNION ALL SELECT 'bronze', 'order_products_train', count(*) FROM order_products_train
UNION ALL SELECT 'bronze', 'products', count(*) FROM products
UNION ALL SELECT 'bronze', 'aisles', count(*) FROM aisles
UNION ALL SELECT 'bronze', 'departments', count(*) FROM departments
UNION ALL SELECT 'silver', 'clean_sales', count(*) FROM clean_sales
UNION ALL SELECT 'silver', 'enrich_orders', count(*) FROM enrich_orders
UNION ALL SELECT 'golden', 'kpi_sales_by_category', count(*) FROM kpi_sales_by_category
UNION ALL SELECT 'golden', 'kpi_orders_by_dept_aisle', count(*) FROM kpi_orders_by_dept_aisle
UNION ALL SELECT 'golden', 'kpi_reorder_rate', count(*) FROM kpi_reorder_rate
