SELECT * FROM order_products_prior WHERE ingestion_date < '2024-10-01'
