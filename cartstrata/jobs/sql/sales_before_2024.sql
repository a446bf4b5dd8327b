SELECT * FROM shop_sales WHERE ingestion_date < '2024-01-01'
