-- uses: enrich_orders, kpi_orders_by_dept_aisle
SELECT
    department,
    count(product_id) AS line_count,
    count(DISTINCT order_id) AS distinct_orders,
    count(DISTINCT product_id) AS distinct_products,
    (
        SELECT sum(order_count) FROM kpi_orders_by_dept_aisle AS k
        WHERE k.department IS NOT DISTINCT FROM e.department
    )::BIGINT AS sum_of_aisle_orders
FROM enrich_orders AS e
GROUP BY department
