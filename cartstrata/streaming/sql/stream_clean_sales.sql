-- The stream ends where the batch job does.
-- uses: clean_sales
SELECT * EXCLUDE (ingestion_date) FROM clean_sales
