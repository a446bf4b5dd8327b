-- uses: basket_contents
SELECT
    product_id,
    count(*) AS basket_count,
    row_number() OVER ranking AS volume_rank,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM basket_contents
GROUP BY product_id
WINDOW ranking AS (ORDER BY count(*) DESC, product_id)
