-- uses: kept_lines, enrich_orders, kpi_orders_by_dept_aisle, kpi_reorder_rate
SELECT
    bronze AS bronze_lines,
    bronze - kept AS dropped_repeats,
    kept - headed AS dropped_orphans,
    joined - headed AS added_by_orders,
    silver - joined AS added_by_products,
    silver AS silver_rows,
    (SELECT coalesce(sum(line_count), 0) FROM kpi_orders_by_dept_aisle)::BIGINT AS aisle_kpi_lines,
    (SELECT coalesce(sum(times_ordered), 0) FROM kpi_reorder_rate)::BIGINT AS reorder_kpi_lines
FROM (
    SELECT
        (SELECT count(*) FROM order_products_prior) AS bronze,
        (SELECT count(*) FROM kept_lines) AS kept,
        (SELECT count(*) FROM kept_lines SEMI JOIN basket_orders USING (order_id)) AS headed,
        (SELECT count(*) FROM kept_lines JOIN basket_orders USING (order_id)) AS joined,
        (SELECT count(*) FROM enrich_orders) AS silver
)
