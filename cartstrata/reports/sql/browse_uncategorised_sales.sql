SELECT
    row_number() OVER (
        ORDER BY
            sale_date, price, discount, customer_segment, marketing_spend, units_sold,
            ingestion_date
    ) AS row_no,
    (row_no + 99) // 100 AS page_no,
    *
FROM shop_sales
WHERE product_category IS NULL
