-- uses: enrich_orders
WITH visits AS (
    SELECT department, order_id, count(*) OVER (PARTITION BY department) AS order_count
    FROM (SELECT DISTINCT department, order_id FROM enrich_orders)
)
SELECT
    a.department AS department_a,
    b.department AS department_b,
    count(*) AS shared_orders,
    a.order_count - count(*) AS only_a_orders,
    b.order_count - count(*) AS only_b_orders,
    shared_orders / (shared_orders + only_a_orders + only_b_orders) AS overlap_share
FROM visits AS a
JOIN visits AS b ON b.order_id = a.order_id AND b.department > a.department
GROUP BY a.department, b.department, a.order_count, b.order_count
