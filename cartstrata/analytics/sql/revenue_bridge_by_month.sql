-- uses: priced_sales
WITH months AS (
    SELECT
        product_category,
        date_trunc('month', order_date)::DATE AS order_month,
        sum(units_sold)::DOUBLE AS units,
        sum(price_units * units_sold) / 10000 AS list_revenue,
        sum(revenue::DECIMAL(20, 2))::DOUBLE AS revenue
    FROM priced_sales
    WHERE order_date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.product_category,
    m.order_month,
    p.revenue AS previous_revenue,
    (m.units - p.units) * (p.list_revenue / nullif(p.units, 0)) AS volume_effect,
    m.list_revenue - m.units * (p.list_revenue / nullif(p.units, 0)) AS price_effect,
    (p.list_revenue - p.revenue) - (m.list_revenue - m.revenue) AS discount_effect,
    m.revenue
FROM months AS m
JOIN months AS p
    ON p.product_category IS NOT DISTINCT FROM m.product_category
    AND p.order_month + INTERVAL 1 MONTH = m.order_month
