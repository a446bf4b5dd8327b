SELECT
    'order_products_prior' AS table_name,
    'order_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(order_id) AS null_rows,
    count(order_id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT order_id) FILTER (known IS NULL) AS orphan_keys
FROM order_products_prior
LEFT JOIN (SELECT DISTINCT order_id AS known FROM basket_orders) ON known = order_id
UNION ALL
SELECT
    'order_products_prior' AS table_name,
    'product_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(product_id) AS null_rows,
    count(product_id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT product_id) FILTER (known IS NULL) AS orphan_keys
FROM order_products_prior
LEFT JOIN (SELECT DISTINCT product_id AS known FROM products) ON known = product_id
UNION ALL
SELECT
    'order_products_train' AS table_name,
    'order_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(order_id) AS null_rows,
    count(order_id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT order_id) FILTER (known IS NULL) AS orphan_keys
FROM order_products_train
LEFT JOIN (SELECT DISTINCT order_id AS known FROM basket_orders) ON known = order_id
UNION ALL
SELECT
    'order_products_train' AS table_name,
    'product_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(product_id) AS null_rows,
    count(product_id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT product_id) FILTER (known IS NULL) AS orphan_keys
FROM order_products_train
LEFT JOIN (SELECT DISTINCT product_id AS known FROM products) ON known = product_id
UNION ALL
SELECT
    'products' AS table_name,
    'aisle_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(aisle_id) AS null_rows,
    count(aisle_id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT aisle_id) FILTER (known IS NULL) AS orphan_keys
FROM products
LEFT JOIN (SELECT DISTINCT aisle_id AS known FROM aisles) ON known = aisle_id
UNION ALL
SELECT
    'products' AS table_name,
    'department_id' AS column_name,
    count(*) AS row_count,
    count(*) - count(department_id) AS null_rows,
    count(department_id) FILTER (known IS NULL) AS orphan_rows,
    count(DISTINCT department_id) FILTER (known IS NULL) AS orphan_keys
FROM products
LEFT JOIN (SELECT DISTINCT department_id AS known FROM departments) ON known = department_id
