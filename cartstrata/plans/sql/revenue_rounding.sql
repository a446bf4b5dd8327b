-- uses: sales_with_revenue
SELECT
    price,
    discount,
    units_sold,
    price * units_sold * (100 - discount) / 100 AS unrounded_revenue,
    revenue,
    round(revenue - unrounded_revenue, 8) AS rounding
FROM sales_with_revenue
WHERE revenue IS NOT NULL
