SELECT * FROM shop_sales WHERE price IS NOT NULL AND units_sold IS NOT NULL
