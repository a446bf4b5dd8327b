-- uses: kpi_orders_by_dept_aisle
SELECT
    department,
    aisle,
    line_count,
    line_count / sum(line_count) OVER (PARTITION BY department) AS department_share,
    line_count / sum(line_count) OVER () AS total_share,
    (rank() OVER (PARTITION BY department ORDER BY line_count DESC))::INTEGER AS aisle_rank
FROM kpi_orders_by_dept_aisle
WHERE line_count > 0
