-- The rows that the files of aisles give.
-- uses: landed_fields
SELECT
    longs[1] AS aisle_id,
    texts[2] AS aisle,
    feed,
    file_name,
    NULL::TIMESTAMP AS ingestion_date
FROM landed_fields
WHERE feed = 'aisles'
