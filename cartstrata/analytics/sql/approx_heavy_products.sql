SELECT product_id, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM order_products_prior
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY 500 * approx_lines >= total_lines
