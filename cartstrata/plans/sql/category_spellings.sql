SELECT product_category, count(*) AS row_count, trim(product_category, ' ') AS filed_under
FROM shop_sales
GROUP BY product_category
