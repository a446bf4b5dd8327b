SELECT
    window_start,
    department_id,
    count(*) AS line_count,
    count(*) FILTER (reordered = 1) AS reordered_lines
FROM (
    SELECT *, ingestion_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM order_products_prior
)
LEFT JOIN (SELECT product_id, min(department_id) AS department_id FROM products GROUP BY product_id)
    USING (product_id)
GROUP BY window_start, department_id
