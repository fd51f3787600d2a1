-- The 15 department names with the most lines.
SELECT row_number() OVER (ORDER BY count(*) DESC, department) AS rank,
    department,
    count(*) AS n_lines
FROM prior_lines
JOIN products USING (product_id)
JOIN aisles USING (aisle_id)
JOIN departments USING (department_id)
WHERE department IS NOT NULL
GROUP BY department
QUALIFY rank <= 15
