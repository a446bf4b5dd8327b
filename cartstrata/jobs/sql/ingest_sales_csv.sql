-- uses: landed_sales
SELECT * EXCLUDE (feed, file_name, ingestion_date)
FROM landed_sales
