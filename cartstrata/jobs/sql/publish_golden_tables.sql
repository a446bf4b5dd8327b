-- uses: kpi_sales_by_category, kpi_orders_by_dept_aisle, kpi_reorder_rate
SELECT unnest([1, 2]) AS attempt, table_name, unnest(['added', 'skipped']) AS status, row_count
FROM (
    SELECT 'kpi_sales_by_category' AS table_name, count(*) AS row_count FROM kpi_sales_by_category
    UNION ALL SELECT 'kpi_orders_by_dept_aisle', count(*) FROM kpi_orders_by_dept_aisle
    UNION ALL SELECT 'kpi_reorder_rate', count(*) FROM kpi_reorder_rate
)
