-- The bronze sales table after the manual edits.
-- uses: apply_sale_edits
SELECT *, NULL::TIMESTAMP AS ingestion_date
FROM apply_sale_edits
