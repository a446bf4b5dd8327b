-- uses: sales_with_revenue
WITH classed AS (
    SELECT
        *,
        CASE
            WHEN coalesce(sale_date, product_category, customer_segment) IS NULL
                AND coalesce(price, discount, marketing_spend, units_sold) IS NULL THEN 'blank'
            WHEN price IS NULL OR units_sold IS NULL THEN 'missing'
            WHEN row_number() OVER twins > 1 THEN 'repeated'
            ELSE 'kept'
        END AS fate
    FROM sales_with_revenue
    WINDOW twins AS (
        PARTITION BY
            sale_date, trim(product_category, ' '), price, discount,
            trim(customer_segment, ' '), marketing_spend, units_sold
        ORDER BY ingestion_date
    )
)
SELECT
    date_trunc('month', ingestion_date)::DATE AS load_month,
    count(*) AS rows_in,
    count(*) FILTER (fate = 'blank') AS blank_rows,
    count(*) FILTER (fate = 'missing') AS missing_measure_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'kept') AS rows_out,
    count(*) FILTER (fate = 'kept' AND order_date IS NULL) AS undated_rows,
    count(*) FILTER (fate = 'kept' AND discount IS NULL) AS no_revenue_rows
FROM classed
GROUP BY load_month
