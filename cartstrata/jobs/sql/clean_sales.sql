-- uses: sales_with_revenue
SELECT
    order_date,
    trim(product_category, ' ') AS product_category,
    price,
    discount,
    trim(customer_segment, ' ') AS customer_segment,
    marketing_spend,
    units_sold,
    revenue,
    min(ingestion_date) AS ingestion_date
FROM sales_with_revenue
WHERE price IS NOT NULL AND units_sold IS NOT NULL
GROUP BY sale_date, 1, 2, 3, 4, 5, 6, 7, 8
