-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT
        unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there, pair_count
    FROM product_pairs
),
shares AS (SELECT *, pair_count / sum(pair_count) OVER (PARTITION BY here) AS passed FROM links),
scores AS (
    SELECT
        0 AS iteration,
        here AS product_id,
        count(*) AS neighbour_count,
        1 / count(*) OVER () AS uniform,
        uniform AS score
    FROM links
    GROUP BY here
    UNION ALL
    SELECT iteration + 1, there, count(*), uniform, 0.15 * uniform + 0.85 * sum(score * passed)
    FROM scores
    JOIN shares ON here = product_id
    WHERE iteration < 20
    GROUP BY iteration, there, uniform
)
SELECT product_id, neighbour_count, score FROM scores WHERE iteration = 20
