-- uses: landed_sales AS shop_sales, landed_orders AS basket_orders
-- uses: landed_prior_lines AS order_products_prior, landed_products AS products
-- uses: landed_aisles AS aisles, landed_departments AS departments
-- uses: report_executive_totals, report_revenue_share, report_orders_by_department
-- uses: report_aisle_treemap, report_top_reorder, report_volume_vs_reorder
SELECT
    report, product_category, department, aisle, product_id, product_name, total_revenue,
    total_units, avg_price, share_pct, line_count, distinct_orders, distinct_products,
    sum_of_aisle_orders, department_share, total_share, aisle_rank, place, times_ordered,
    reorder_rate, correlation
FROM (
    SELECT 'report_executive_totals' AS report, * FROM report_executive_totals
    UNION ALL BY NAME
    SELECT 'report_revenue_share' AS report, * FROM report_revenue_share
    UNION ALL BY NAME
    SELECT 'report_orders_by_department' AS report, * FROM report_orders_by_department
    UNION ALL BY NAME
    SELECT 'report_aisle_treemap' AS report, * FROM report_aisle_treemap
    UNION ALL BY NAME
    SELECT 'report_top_reorder' AS report, * FROM report_top_reorder
    UNION ALL BY NAME
    SELECT 'report_volume_vs_reorder' AS report, * FROM report_volume_vs_reorder
)
