-- uses: clean_sales, enrich_orders
-- uses: kpi_sales_by_category, kpi_orders_by_dept_aisle, kpi_reorder_rate
SELECT 'clean_sales' AS table_name, count(*) AS rows_written FROM clean_sales
UNION ALL SELECT 'enrich_orders', count(*) FROM enrich_orders
UNION ALL SELECT 'kpi_sales_by_category', count(*) FROM kpi_sales_by_category
UNION ALL SELECT 'kpi_orders_by_dept_aisle', count(*) FROM kpi_orders_by_dept_aisle
UNION ALL SELECT 'kpi_reorder_rate', count(*) FROM kpi_reorder_rate
