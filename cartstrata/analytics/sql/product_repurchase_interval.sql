WITH headers AS (
    SELECT * FROM basket_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL
),
visits AS (
    SELECT
        user_id,
        order_number,
        sum(coalesce(max(days_since_prior_order), 0))
            OVER (PARTITION BY user_id ORDER BY order_number) AS visit_day
    FROM headers
    GROUP BY user_id, order_number
),
purchases AS (
    SELECT DISTINCT user_id, product_id, order_number, visit_day
    FROM order_products_prior
    JOIN headers USING (order_id)
    JOIN visits USING (user_id, order_number)
    WHERE product_id IS NOT NULL
),
intervals AS (
    SELECT
        *,
        visit_day - lag(visit_day) OVER (PARTITION BY user_id, product_id ORDER BY order_number)
            AS waited
    FROM purchases
)
SELECT
    product_id,
    count(*) AS interval_count,
    count(DISTINCT user_id) AS repeat_shoppers,
    avg(waited) AS mean_days,
    median(waited) AS median_days
FROM intervals
WHERE waited IS NOT NULL
GROUP BY product_id
