-- The aisles table after the manual edits.
WITH winners AS (
    SELECT * FROM catalog_edits
    WHERE aisle_id IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY aisle_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT aisle_id, aisle FROM aisles ANTI JOIN winners USING (aisle_id)
UNION ALL
SELECT aisle_id, new_name FROM winners WHERE edit_kind = 'upsert'
