-- uses: kpi_reorder_rate
SELECT *, nullif(corr(times_ordered, reorder_rate) OVER (), 'NaN'::DOUBLE) AS correlation
FROM kpi_reorder_rate
WHERE reorder_rate IS NOT NULL
