SELECT *
FROM shop_sales
WHERE coalesce(sale_date, product_category, customer_segment) IS NOT NULL
    OR coalesce(price, discount, marketing_spend, units_sold) IS NOT NULL
