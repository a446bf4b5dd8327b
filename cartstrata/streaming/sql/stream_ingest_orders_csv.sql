-- uses: landed_orders
SELECT file_name, * EXCLUDE (feed, file_name, ingestion_date)
FROM landed_orders
