-- The rows that the files of products give.
-- uses: landed_fields
SELECT
    longs[1] AS product_id,
    texts[2] AS product_name,
    longs[3] AS aisle_id,
    longs[4] AS department_id,
    feed,
    file_name,
    NULL::TIMESTAMP AS ingestion_date
FROM landed_fields
WHERE feed = 'products'
