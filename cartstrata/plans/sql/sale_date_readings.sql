-- uses: sales_with_revenue
SELECT sale_date, count(*) AS row_count, order_date FROM sales_with_revenue GROUP BY ALL
