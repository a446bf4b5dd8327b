-- One prior line for each order and product.
SELECT order_id, product_id, add_to_cart_order, reordered
FROM order_products_prior
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY add_to_cart_order NULLS LAST, reordered NULLS LAST
) = 1
