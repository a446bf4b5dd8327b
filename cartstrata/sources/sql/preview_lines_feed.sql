-- uses: landed_prior_lines
SELECT * EXCLUDE (feed, file_name, ingestion_date) FROM landed_prior_lines
