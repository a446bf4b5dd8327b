-- uses: clean_sales
SELECT
    subject,
    delay_days::INTEGER AS delay_days,
    count(*) AS case_count,
    max(arrived_share) AS arrived_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY subject ORDER BY delay_days) AS arrived_share
    FROM (
        SELECT 'sale' AS subject, ingestion_date::DATE - order_date AS delay_days FROM clean_sales
        UNION ALL
        SELECT 'order_header', min(o.ingestion_date)::DATE - min(l.ingestion_date)::DATE
        FROM order_products_prior AS l
        JOIN basket_orders AS o USING (order_id)
        GROUP BY order_id
    )
    WHERE delay_days IS NOT NULL
)
GROUP BY subject, delay_days
