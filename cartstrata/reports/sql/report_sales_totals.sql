-- uses: priced_sales
SELECT
    sum(revenue::DECIMAL(20, 2))::DOUBLE AS total_revenue,
    sum(units_sold)::BIGINT AS total_units,
    sign(sum(price_units)) * ((abs(sum(price_units)) + 50 * count(*)) // nullif(100 * count(*), 0))
        / 100 AS avg_price
FROM priced_sales
