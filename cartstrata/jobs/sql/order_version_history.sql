-- uses: valid_order_edits
SELECT
    * EXCLUDE (edit_id, edited_at, edit_kind),
    (row_number() OVER history)::INTEGER AS version_no,
    edited_at AS valid_from,
    lead(edited_at) OVER history AS valid_to
FROM valid_order_edits
WINDOW history AS (PARTITION BY order_id ORDER BY edited_at, edit_id)
QUALIFY edit_kind = 'upsert'
UNION ALL
SELECT DISTINCT o.* EXCLUDE (ingestion_date), 0, NULL::TIMESTAMP, e.first_edit
FROM basket_orders AS o
JOIN (SELECT order_id, min(edited_at) AS first_edit FROM valid_order_edits GROUP BY ALL) AS e
    ON e.order_id = o.order_id
