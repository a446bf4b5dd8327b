SELECT
    user_id,
    count(DISTINCT order_id) AS order_count,
    max(order_number) AS last_number,
    max(order_number) - count(DISTINCT order_number) AS missing_numbers,
    count(DISTINCT order_number) FILTER (holders > 1) AS clashing_numbers,
    count(DISTINCT order_id) FILTER (
        order_number = 1 AND days_since_prior_order IS NOT NULL
        OR order_number > 1 AND days_since_prior_order IS NULL
    ) AS bad_gap_orders
FROM (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY user_id, order_number) AS holders
    FROM basket_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_number >= 1
)
GROUP BY user_id
HAVING missing_numbers + clashing_numbers + bad_gap_orders > 0
