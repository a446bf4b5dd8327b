-- uses: basket_contents
WITH RECURSIVE members AS (
    SELECT order_id, product_id AS item, count(DISTINCT order_id) OVER () AS total
    FROM basket_contents
),
occurrences AS (
    SELECT order_id, [item] AS itemset, total, count(*) OVER (PARTITION BY item) AS baskets
    FROM members
    QUALIFY baskets >= 10 AND 500 * baskets >= total
    UNION ALL
    SELECT
        o.order_id,
        list_append(o.itemset, m.item),
        o.total,
        count(*) OVER (PARTITION BY o.itemset, m.item) AS holders
    FROM occurrences AS o
    JOIN members AS m ON m.order_id = o.order_id AND m.item > o.itemset[-1]
    QUALIFY holders >= 10 AND 500 * holders >= o.total
)
SELECT DISTINCT
    itemset AS product_ids,
    len(itemset)::INTEGER AS set_size,
    baskets AS basket_count,
    baskets / total AS support
FROM occurrences
