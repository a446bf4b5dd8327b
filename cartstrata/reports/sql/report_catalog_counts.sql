SELECT
    department,
    count(DISTINCT aisle_id) AS aisle_count,
    count(DISTINCT product_id) AS listed_products,
    count(DISTINCT product_id) FILTER (ordered) AS ordered_products,
    count(DISTINCT product_id) FILTER (NOT ordered) AS unordered_products
FROM (
    SELECT *, EXISTS (FROM order_products_prior AS l WHERE l.product_id = p.product_id) AS ordered
    FROM products AS p
    WHERE product_id IS NOT NULL
)
LEFT JOIN departments USING (department_id)
GROUP BY department
