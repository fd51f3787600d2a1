-- The catalogue with aisle and department names.
SELECT product_id, product_name, aisle_id, aisle, department_id, department
FROM products
JOIN aisles USING (aisle_id)
JOIN departments USING (department_id)
