-- The sales KPI after the manual edits.
-- uses: edited_sales AS shop_sales, kpi_sales_by_category
SELECT * FROM kpi_sales_by_category
