WITH edits AS (SELECT DISTINCT * FROM sale_edits),
signed AS (
    SELECT * EXCLUDE (ingestion_date), 1 AS copies FROM shop_sales
    UNION ALL SELECT old_row.*, -1 FROM edits
    UNION ALL SELECT new_row.*, 1 FROM edits WHERE new_row IS NOT NULL
),
net AS (SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS copies FROM signed GROUP BY ALL)
SELECT * EXCLUDE (copies, copy_no)
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM net WHERE copies > 0)
