-- uses: priced_sales
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    product_category,
    count(*) AS sale_count,
    sum(revenue::DECIMAL(20, 2))::DOUBLE AS total_revenue,
    sum(units_sold)::BIGINT AS total_units,
    sign(sum(price_units)) * ((abs(sum(price_units)) + 50 * count(*)) // (100 * count(*)))
        / 100 AS avg_price
FROM priced_sales
GROUP BY order_month, product_category
