-- uses: clean_sales
SELECT
    product_category,
    first_value(product_category) OVER (
        PARTITION BY lower(trim(product_category, ' ' || chr(9) || chr(160)))
        ORDER BY count(*) DESC, product_category
    ) AS usual_spelling,
    count(*) AS sale_count,
    sum(revenue::DECIMAL(20, 2))::DOUBLE AS total_revenue
FROM clean_sales
GROUP BY product_category
QUALIFY product_category <> usual_spelling
