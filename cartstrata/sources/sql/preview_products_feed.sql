-- uses: landed_products
SELECT * EXCLUDE (feed, file_name, ingestion_date) FROM landed_products
