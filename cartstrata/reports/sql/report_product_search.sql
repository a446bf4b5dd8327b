-- uses: kpi_reorder_rate
SELECT *
FROM (VALUES ('smoked'), ('CRÈME'), ('100%')) AS terms (term)
JOIN kpi_reorder_rate ON contains(lower(product_name), lower(term))
