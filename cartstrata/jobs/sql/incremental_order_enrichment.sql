-- uses: kept_lines, enrich_orders
SELECT 'enriched' AS status, * FROM enrich_orders
UNION ALL BY NAME
SELECT 'waiting' AS status, order_id, product_id, reordered
FROM kept_lines ANTI JOIN basket_orders USING (order_id)
WHERE order_id IS NOT NULL
