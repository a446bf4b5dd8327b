-- uses: report_sales_totals, enrich_orders, kpi_orders_by_dept_aisle
SELECT
    *,
    (SELECT count(DISTINCT order_id) FROM enrich_orders) AS distinct_orders,
    (SELECT count(DISTINCT product_id) FROM enrich_orders) AS distinct_products,
    (SELECT coalesce(sum(order_count), 0) FROM kpi_orders_by_dept_aisle)::BIGINT
        AS sum_of_aisle_orders
FROM report_sales_totals
