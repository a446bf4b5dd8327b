-- The rows that the files of shop_sales give.
-- uses: landed_fields
SELECT
    texts[1] AS sale_date,
    texts[2] AS product_category,
    doubles[3] AS price,
    doubles[4] AS discount,
    texts[5] AS customer_segment,
    doubles[6] AS marketing_spend,
    ints[7] AS units_sold,
    feed,
    file_name,
    NULL::TIMESTAMP AS ingestion_date
FROM landed_fields
WHERE feed = 'shop_sales'
