-- The stream ends where the batch job does.
-- uses: kpi_reorder_rate
SELECT * FROM kpi_reorder_rate
