-- uses: edited_reorder_kpi, kpi_reorder_rate
SELECT
    coalesce(n.product_id, o.product_id) AS product_id,
    coalesce(n.product_name, o.product_name) AS product_name,
    CASE
        WHEN o.times_ordered IS NULL THEN 'insert'
        WHEN n.times_ordered IS NULL THEN 'delete'
        ELSE 'update'
    END AS change_kind,
    o.times_ordered AS old_times_ordered,
    o.reorder_rate AS old_reorder_rate,
    n.times_ordered AS new_times_ordered,
    n.reorder_rate AS new_reorder_rate
FROM kpi_reorder_rate AS o
FULL JOIN edited_reorder_kpi AS n
    ON n.product_id IS NOT DISTINCT FROM o.product_id
    AND n.product_name IS NOT DISTINCT FROM o.product_name
WHERE o.times_ordered IS DISTINCT FROM n.times_ordered
    OR o.reorder_rate IS DISTINCT FROM n.reorder_rate
