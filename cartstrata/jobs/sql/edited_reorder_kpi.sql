-- The reorder KPI after the manual edits of orders.
-- uses: merge_order_edits AS basket_orders, kpi_reorder_rate
SELECT * FROM kpi_reorder_rate
