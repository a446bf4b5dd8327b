-- uses: clean_sales
WITH months AS (
    SELECT
        customer_segment,
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS sale_count,
        sum(marketing_spend::VARCHAR::DECIMAL(24, 4))::DOUBLE AS total_spend,
        sum(revenue::DECIMAL(20, 2))::DOUBLE AS total_revenue,
        total_revenue / nullif(total_spend, 0) AS revenue_per_spend
    FROM clean_sales
    WHERE order_date IS NOT NULL AND revenue IS NOT NULL AND marketing_spend IS NOT NULL
    GROUP BY customer_segment, order_month
)
SELECT m.*, p.revenue_per_spend AS previous_revenue_per_spend
FROM months AS m
LEFT JOIN months AS p
    ON p.customer_segment IS NOT DISTINCT FROM m.customer_segment
    AND p.order_month + INTERVAL 1 MONTH = m.order_month
