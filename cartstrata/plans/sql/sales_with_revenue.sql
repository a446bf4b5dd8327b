SELECT
    *,
    CASE
        WHEN regexp_full_match(sale_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            AND sale_date NOT LIKE '%-0000'
        THEN try_strptime(sale_date, '%d-%m-%Y')::DATE
    END AS order_date,
    round(
        price::VARCHAR::DECIMAL(24, 4) * (100 - discount::VARCHAR::DECIMAL(10, 4)) * units_sold
    )::DOUBLE / 100 AS revenue
FROM shop_sales
