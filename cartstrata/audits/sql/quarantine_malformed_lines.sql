-- uses: landed_fields
WITH judged AS (
    SELECT
        *,
        len(texts) - CASE
            WHEN feed IN ('shop_sales', 'basket_orders') THEN 7
            WHEN feed = 'products' THEN 5
            WHEN feed IN ('order_products_prior', 'order_products_train') THEN 4
            WHEN feed IN ('aisles', 'departments') THEN 2
        END AS surplus,
        CASE
            WHEN surplus <> 0 THEN NULL
            WHEN feed = 'shop_sales' THEN CASE
                WHEN texts[3] IS NOT NULL AND doubles[3] IS NULL THEN 'price'
                WHEN texts[4] IS NOT NULL AND doubles[4] IS NULL THEN 'discount'
                WHEN texts[6] IS NOT NULL AND doubles[6] IS NULL THEN 'marketing_spend'
                WHEN texts[7] IS NOT NULL AND ints[7] IS NULL THEN 'units_sold'
            END
            WHEN feed = 'basket_orders' THEN CASE
                WHEN texts[1] IS NOT NULL AND longs[1] IS NULL THEN 'order_id'
                WHEN texts[2] IS NOT NULL AND longs[2] IS NULL THEN 'user_id'
                WHEN texts[4] IS NOT NULL AND ints[4] IS NULL THEN 'order_number'
                WHEN texts[5] IS NOT NULL AND ints[5] IS NULL THEN 'order_dow'
                WHEN texts[6] IS NOT NULL AND ints[6] IS NULL THEN 'order_hour_of_day'
                WHEN texts[7] IS NOT NULL AND doubles[7] IS NULL THEN 'days_since_prior_order'
            END
            WHEN feed LIKE 'order_products_%' THEN CASE
                WHEN texts[1] IS NOT NULL AND longs[1] IS NULL THEN 'order_id'
                WHEN texts[2] IS NOT NULL AND longs[2] IS NULL THEN 'product_id'
                WHEN texts[3] IS NOT NULL AND ints[3] IS NULL THEN 'add_to_cart_order'
                WHEN texts[4] IS NOT NULL AND ints[4] IS NULL THEN 'reordered'
            END
            WHEN feed = 'products' THEN CASE
                WHEN texts[1] IS NOT NULL AND longs[1] IS NULL THEN 'product_id'
                WHEN texts[3] IS NOT NULL AND longs[3] IS NULL THEN 'aisle_id'
                WHEN texts[4] IS NOT NULL AND longs[4] IS NULL THEN 'department_id'
            END
            WHEN feed = 'aisles' THEN CASE
                WHEN texts[1] IS NOT NULL AND longs[1] IS NULL THEN 'aisle_id'
            END
            WHEN feed = 'departments' THEN CASE
                WHEN texts[1] IS NOT NULL AND longs[1] IS NULL THEN 'department_id'
            END
        END AS bad_column
    FROM landed_fields
)
SELECT
    file_name,
    line_no,
    feed,
    CASE
        WHEN surplus < 0 THEN 'too_few_fields'
        WHEN surplus > 0 THEN 'too_many_fields'
        ELSE 'bad_number'
    END AS reason,
    bad_column,
    line_text
FROM judged
WHERE surplus <> 0 OR bad_column IS NOT NULL
