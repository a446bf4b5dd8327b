SELECT * REPLACE (
    trim(product_category, ' ') AS product_category,
    trim(customer_segment, ' ') AS customer_segment
)
FROM shop_sales
