-- uses: editable_cells
WITH declared AS (
    SELECT 'aisles' AS table_name, * FROM (DESCRIBE aisles)
    UNION ALL SELECT 'departments', * FROM (DESCRIBE departments)
    UNION ALL SELECT 'basket_orders', * FROM (DESCRIBE basket_orders)
    UNION ALL SELECT 'shop_sales', * FROM (DESCRIBE shop_sales)
)
SELECT
    d.table_name,
    d.column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type,
    count(c.column_name) AS row_count,
    count(c.column_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    data_type IN ('string', 'int') AND distinct_count BETWEEN 1 AND 500 AS is_filter
FROM declared AS d
LEFT JOIN editable_cells AS c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name, column_type
