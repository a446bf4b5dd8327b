-- uses: priced_sales
WITH sorted AS (
    SELECT product_category AS category, list(price_units ORDER BY price_units) AS prices
    FROM priced_sales
    GROUP BY category
),
quartiles AS (
    SELECT category, prices[(len(prices) + 3) // 4] AS q1, prices[(3 * len(prices) + 3) // 4] AS q3
    FROM sorted
)
SELECT
    order_date, product_category, price, discount, customer_segment, marketing_spend, units_sold,
    q1 / 10000 AS lower_quartile,
    q3 / 10000 AS upper_quartile
FROM priced_sales
JOIN quartiles ON category IS NOT DISTINCT FROM product_category
WHERE price_units NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
