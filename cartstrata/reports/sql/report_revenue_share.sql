-- uses: kpi_sales_by_category
SELECT
    product_category,
    total_revenue,
    100 * total_revenue / nullif(sum(total_revenue::DECIMAL(20, 2)) OVER (), 0) AS share_pct
FROM kpi_sales_by_category
