-- Each user's bought items as a sorted list of indices.
WITH bought AS (
    SELECT l.*, o.user_id, o.order_dow, o.order_hour_of_day
    FROM (FROM prior_lines UNION ALL FROM last_lines) AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
    FROM (SELECT DISTINCT user_id FROM bought)
),
items AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS item_idx
    FROM (SELECT DISTINCT product_id FROM bought)
)
SELECT user_id, user_idx,
    list_sort(list(DISTINCT item_idx)) AS item_indices,
    count(DISTINCT item_idx) AS n_cells,
    (SELECT count(*) FROM items) AS n_columns
FROM bought
JOIN users USING (user_id)
JOIN items USING (product_id)
GROUP BY user_id, user_idx
