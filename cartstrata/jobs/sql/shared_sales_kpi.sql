-- uses: kpi_sales_by_category
SELECT * FROM kpi_sales_by_category
