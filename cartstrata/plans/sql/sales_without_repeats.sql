SELECT * EXCLUDE (ingestion_date), min(ingestion_date) AS ingestion_date
FROM shop_sales
GROUP BY ALL
