-- uses: kpi_reorder_rate
SELECT
    row_number() OVER (
        ORDER BY
            reorder_rate DESC, times_ordered DESC, product_id NULLS LAST, product_name NULLS LAST
    )::INTEGER AS place,
    *
FROM kpi_reorder_rate
WHERE reorder_rate IS NOT NULL
QUALIFY place <= 25
