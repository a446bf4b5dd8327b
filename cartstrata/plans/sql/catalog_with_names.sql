SELECT product_id, product_name, aisle, department
FROM products
LEFT JOIN aisles USING (aisle_id)
LEFT JOIN departments USING (department_id)
WHERE product_id IS NOT NULL
