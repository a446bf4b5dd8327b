-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM product_pairs
    WHERE 10 * pair_count >= count_a + count_b - pair_count
),
reachable AS (
    SELECT here AS product_id, there AS relative_id FROM links
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = relative_id
)
SELECT product_id, min(relative_id) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY product_id
