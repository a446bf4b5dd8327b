-- uses: enrich_orders
WITH volumes AS (
    SELECT
        user_id,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT product_id) AS product_count,
        count(product_id) AS line_count,
        avg(reordered) AS reorder_rate
    FROM enrich_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
favourites AS (
    SELECT user_id, department AS top_department
    FROM enrich_orders
    WHERE department IS NOT NULL
    GROUP BY user_id, department
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, department) = 1
),
rhythms AS (
    SELECT user_id, avg(days_since_prior_order) AS avg_days_between
    FROM basket_orders
    GROUP BY user_id
)
SELECT * FROM volumes LEFT JOIN favourites USING (user_id) LEFT JOIN rhythms USING (user_id)
