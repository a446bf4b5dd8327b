-- The pairs of products that share ten baskets or more, with the baskets of each.
-- uses: basket_contents
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_contents)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    a.baskets AS count_a,
    b.baskets AS count_b,
    count(*) AS pair_count
FROM counted AS a
JOIN counted AS b ON b.order_id = a.order_id AND b.product_id > a.product_id
GROUP BY ALL
HAVING count(*) >= 10
