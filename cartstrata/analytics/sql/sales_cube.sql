-- uses: priced_sales
SELECT
    grouping(product_category, customer_segment, order_month)::INTEGER AS rolled_up,
    product_category,
    customer_segment,
    order_month,
    count(*) AS sale_count,
    sum(revenue::DECIMAL(20, 2))::DOUBLE AS total_revenue,
    sum(units_sold)::BIGINT AS total_units,
    sign(sum(price_units)) * ((abs(sum(price_units)) + 50 * count(*)) // (100 * count(*)))
        / 100 AS avg_price
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM priced_sales)
GROUP BY CUBE (product_category, customer_segment, order_month)
HAVING count(*) > 0
