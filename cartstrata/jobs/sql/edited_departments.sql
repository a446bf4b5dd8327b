-- The departments table after the manual edits.
WITH winners AS (
    SELECT * FROM catalog_edits
    WHERE department_id IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT department_id, department FROM departments ANTI JOIN winners USING (department_id)
UNION ALL
SELECT department_id, new_name FROM winners WHERE edit_kind = 'upsert'
