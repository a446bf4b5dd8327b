WITH RECURSIVE members AS (
    SELECT order_id, aisle_id AS item, count(DISTINCT order_id) OVER () AS total
    FROM order_products_prior
    JOIN products USING (product_id)
    WHERE order_id IS NOT NULL AND aisle_id IS NOT NULL
    GROUP BY order_id, aisle_id
),
occurrences AS (
    SELECT order_id, [item] AS itemset, total, count(*) OVER (PARTITION BY item) AS baskets
    FROM members
    QUALIFY baskets >= 10 AND 100 * baskets >= total
    UNION ALL
    SELECT
        o.order_id,
        list_append(o.itemset, m.item),
        o.total,
        count(*) OVER (PARTITION BY o.itemset, m.item) AS holders
    FROM occurrences AS o
    JOIN members AS m ON m.order_id = o.order_id AND m.item > o.itemset[-1]
    QUALIFY holders >= 10 AND 100 * holders >= o.total
),
frequent AS (SELECT DISTINCT itemset, baskets, total FROM occurrences),
rules AS (SELECT *, unnest(itemset) AS then_aisle FROM frequent)
SELECT
    given.itemset AS if_aisles,
    then_aisle,
    rules.baskets AS order_count,
    rules.baskets / given.baskets AS confidence,
    confidence / (alone.baskets / alone.total) AS lift
FROM rules
JOIN frequent AS given ON given.itemset = [a FOR a IN rules.itemset IF a <> then_aisle]
JOIN frequent AS alone ON alone.itemset = [then_aisle]
WHERE 2 * rules.baskets >= given.baskets
