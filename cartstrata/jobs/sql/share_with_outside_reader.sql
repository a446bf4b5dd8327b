-- uses: golden_rows_before_october_2024, golden_rows
SELECT unnest(['after_stop', 'previous']) AS reading, * FROM golden_rows_before_october_2024
UNION ALL
SELECT 'current', * FROM golden_rows
