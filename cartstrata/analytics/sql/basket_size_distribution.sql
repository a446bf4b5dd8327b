-- uses: basket_contents
SELECT
    basket_size,
    count(*) AS basket_count,
    count(*) / sum(count(*)) OVER () AS basket_share,
    sum(count(*)) OVER (ORDER BY basket_size) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT count(*) AS basket_size FROM basket_contents GROUP BY order_id)
GROUP BY basket_size
