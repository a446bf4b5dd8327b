-- The stream ends where the batch job does.
-- uses: kpi_orders_by_dept_aisle
SELECT * FROM kpi_orders_by_dept_aisle
