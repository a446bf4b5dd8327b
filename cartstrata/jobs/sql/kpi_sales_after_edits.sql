-- uses: edited_sales_kpi, kpi_sales_by_category
SELECT
    coalesce(n.product_category, o.product_category) AS product_category,
    n.total_revenue,
    n.total_units,
    n.avg_price,
    round(coalesce(n.total_revenue, 0) - coalesce(o.total_revenue, 0), 2) AS revenue_change,
    coalesce(n.total_units, 0) - coalesce(o.total_units, 0) AS units_change
FROM edited_sales_kpi AS n
FULL JOIN kpi_sales_by_category AS o ON o.product_category IS NOT DISTINCT FROM n.product_category
