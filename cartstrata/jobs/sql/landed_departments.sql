-- The rows that the files of departments give.
-- uses: landed_fields
SELECT
    longs[1] AS department_id,
    texts[2] AS department,
    feed,
    file_name,
    NULL::TIMESTAMP AS ingestion_date
FROM landed_fields
WHERE feed = 'departments'
