-- uses: editable_cells, profile_columns
SELECT table_name, column_name, cell AS filter_value, count(*) AS row_count
FROM editable_cells
JOIN profile_columns USING (table_name, column_name)
WHERE is_filter
GROUP BY table_name, column_name, cell
