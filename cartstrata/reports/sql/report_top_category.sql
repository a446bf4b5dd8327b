-- uses: kpi_sales_by_category
SELECT *
FROM (
    SELECT 'total_revenue' AS measure, product_category, total_revenue AS amount
    FROM kpi_sales_by_category
    UNION ALL
    SELECT 'avg_price', product_category, avg_price FROM kpi_sales_by_category
)
WHERE amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY measure ORDER BY amount DESC, product_category NULLS LAST
) = 1
