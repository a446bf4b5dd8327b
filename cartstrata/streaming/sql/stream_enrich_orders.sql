-- The stream ends where the batch job does.
-- uses: enrich_orders
SELECT * FROM enrich_orders
