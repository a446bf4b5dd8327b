-- uses: edited_sales AS shop_sales, merge_order_edits AS basket_orders
-- uses: edited_aisles AS aisles, edited_departments AS departments, golden_rows
SELECT * FROM golden_rows
