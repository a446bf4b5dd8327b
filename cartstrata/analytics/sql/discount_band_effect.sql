-- uses: priced_sales
SELECT
    product_category,
    (floor(discount / 10) * 10)::INTEGER AS band_start,
    count(*) AS sale_count,
    sum(price_units * units_sold) / 10000 AS list_revenue,
    sum(revenue::DECIMAL(20, 2))::DOUBLE AS net_revenue,
    avg(units_sold) AS avg_units,
    avg(units_sold) / nullif(any_value(undiscounted_units), 0) AS unit_lift
FROM (
    SELECT
        *,
        avg(units_sold) FILTER (discount = 0) OVER (PARTITION BY product_category)
            AS undiscounted_units
    FROM priced_sales
)
WHERE discount BETWEEN 0 AND 100
GROUP BY product_category, band_start
