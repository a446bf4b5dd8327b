WITH RECURSIVE listings AS (
    SELECT
        product_id,
        aisle_id,
        trim(regexp_replace(nfc_normalize(lower(product_name)), '[ \t\x{A0}]+', ' ', 'g'), ' ') AS name
    FROM products
),
links AS (
    SELECT DISTINCT a.product_id AS here, b.product_id AS there
    FROM listings AS a JOIN listings AS b USING (aisle_id, name)
    WHERE name <> '' AND a.product_id <> b.product_id
),
reachable AS (
    SELECT here AS product_id, there AS twin_id FROM links
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = twin_id
)
SELECT
    r.product_id,
    min(twin_id) AS master_id,
    count(DISTINCT twin_id) AS group_size,
    count(DISTINCT order_id) FILTER (twin_id = r.product_id) AS order_count,
    count(DISTINCT order_id) AS group_orders
FROM reachable AS r
LEFT JOIN order_products_prior AS l ON l.product_id = twin_id
GROUP BY r.product_id
