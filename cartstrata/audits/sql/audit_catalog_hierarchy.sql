WITH listings AS (
    SELECT DISTINCT product_id, aisle_id, department_id
    FROM products
    WHERE product_id IS NOT NULL AND aisle_id IS NOT NULL AND department_id IS NOT NULL
),
usual AS (
    SELECT
        aisle_id,
        department_id AS usual_department_id,
        count(*) / sum(count(*)) OVER (PARTITION BY aisle_id) AS usual_share
    FROM listings
    GROUP BY aisle_id, department_id
    QUALIFY row_number() OVER (PARTITION BY aisle_id ORDER BY count(*) DESC, department_id) = 1
)
SELECT *
FROM listings
JOIN usual USING (aisle_id)
WHERE department_id <> usual_department_id
