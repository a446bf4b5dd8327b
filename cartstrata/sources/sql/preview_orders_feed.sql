-- uses: landed_orders
SELECT * EXCLUDE (feed, file_name, ingestion_date) FROM landed_orders
