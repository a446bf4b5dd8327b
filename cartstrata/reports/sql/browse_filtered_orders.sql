SELECT
    row_number() OVER (
        ORDER BY order_id, user_id, order_number, order_hour_of_day, days_since_prior_order
    ) AS row_no,
    (row_no + 99) // 100 AS page_no,
    * EXCLUDE (ingestion_date)
FROM basket_orders
WHERE eval_set = 'train' AND order_dow = 0
