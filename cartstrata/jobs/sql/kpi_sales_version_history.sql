-- uses: priced_sales
SELECT
    load_quarter,
    product_category,
    sum(revenue::DECIMAL(20, 2))::DOUBLE AS total_revenue,
    sum(units_sold)::BIGINT AS total_units,
    sign(sum(price_units)) * ((abs(sum(price_units)) + 50 * count(*)) // (100 * count(*)))
        / 100 AS avg_price
FROM (SELECT DISTINCT date_trunc('quarter', ingestion_date)::DATE AS load_quarter FROM shop_sales)
JOIN priced_sales ON date_trunc('quarter', ingestion_date) <= load_quarter
GROUP BY load_quarter, product_category
