-- uses: edited_aisles AS aisles, edited_departments AS departments, kpi_orders_by_dept_aisle
SELECT * FROM kpi_orders_by_dept_aisle
