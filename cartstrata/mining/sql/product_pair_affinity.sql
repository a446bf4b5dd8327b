-- uses: basket_contents, product_pairs
SELECT
    product_a,
    product_b,
    pair_count,
    pair_count / count_a AS confidence_a_to_b,
    pair_count / count_b AS confidence_b_to_a,
    confidence_a_to_b / (count_b / (SELECT count(DISTINCT order_id) FROM basket_contents)) AS lift
FROM product_pairs
