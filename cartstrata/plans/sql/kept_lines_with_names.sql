-- uses: kept_lines, catalog_with_names
SELECT * FROM kept_lines LEFT JOIN catalog_with_names USING (product_id)
