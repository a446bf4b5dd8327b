SELECT * FROM basket_orders WHERE ingestion_date < '2024-01-01'
