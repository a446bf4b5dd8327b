-- Every cell of the editable tables, as text.
SELECT 'aisles' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM aisles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'departments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM departments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'basket_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM basket_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shop_sales' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_sales)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
