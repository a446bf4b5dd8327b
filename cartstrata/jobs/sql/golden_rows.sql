-- uses: kpi_sales_by_category, kpi_orders_by_dept_aisle, kpi_reorder_rate
SELECT 'kpi_sales_by_category' AS kpi_table, * FROM kpi_sales_by_category
UNION ALL BY NAME
SELECT 'kpi_orders_by_dept_aisle' AS kpi_table, * FROM kpi_orders_by_dept_aisle
UNION ALL BY NAME
SELECT 'kpi_reorder_rate' AS kpi_table, * FROM kpi_reorder_rate
