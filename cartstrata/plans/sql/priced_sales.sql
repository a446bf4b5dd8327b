-- Silver sales with the price as an integer number of hundredths of a cent.
-- uses: clean_sales
SELECT *, (price::VARCHAR::DECIMAL(28, 4) * 10000)::HUGEINT AS price_units
FROM clean_sales
