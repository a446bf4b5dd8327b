WITH kept AS (
    SELECT *
    FROM (
        SELECT *, 'prior' AS origin FROM order_products_prior
        UNION ALL
        SELECT *, 'train' FROM order_products_train
    )
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, order_id, product_id
        ORDER BY add_to_cart_order NULLS LAST, reordered NULLS LAST
    ) = 1
)
SELECT
    product_id,
    count(*) FILTER (origin = 'prior') AS prior_lines,
    count(*) FILTER (origin = 'train') AS train_lines,
    avg(reordered) FILTER (origin = 'prior') AS prior_rate,
    avg(reordered) FILTER (origin = 'train') AS train_rate,
    avg(reordered) AS overall_rate
FROM kept
GROUP BY product_id
