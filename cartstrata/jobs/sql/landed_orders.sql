-- The rows that the files of basket_orders give.
-- uses: landed_fields
SELECT
    longs[1] AS order_id,
    longs[2] AS user_id,
    texts[3] AS eval_set,
    ints[4] AS order_number,
    ints[5] AS order_dow,
    ints[6] AS order_hour_of_day,
    doubles[7] AS days_since_prior_order,
    feed,
    file_name,
    NULL::TIMESTAMP AS ingestion_date
FROM landed_fields
WHERE feed = 'basket_orders'
