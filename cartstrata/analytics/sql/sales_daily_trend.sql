-- uses: clean_sales
WITH days AS (
    SELECT product_category, order_date, coalesce(sum(revenue::DECIMAL(20, 2)), 0) AS revenue
    FROM clean_sales
    WHERE order_date IS NOT NULL
    GROUP BY product_category, order_date
)
SELECT
    d.product_category,
    d.order_date,
    d.revenue::DOUBLE AS day_revenue,
    (sum(e.revenue) FILTER (e.order_date > d.order_date - 7))::DOUBLE AS revenue_7d,
    sum(e.revenue)::DOUBLE AS running_revenue,
    (sum(e.revenue) FILTER (e.order_date = d.order_date - 7))::DOUBLE AS week_before_revenue
FROM days AS d
JOIN days AS e
    ON e.product_category IS NOT DISTINCT FROM d.product_category AND e.order_date <= d.order_date
GROUP BY d.product_category, d.order_date, d.revenue
