-- The last orders' pairs under the earlier orders' indices.
WITH earlier AS (
    SELECT l.*, o.user_id, o.order_dow, o.order_hour_of_day
    FROM prior_lines AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
),
latest AS (
    SELECT l.*, o.user_id, o.order_dow, o.order_hour_of_day
    FROM last_lines AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
    FROM (SELECT DISTINCT user_id FROM earlier)
),
items AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS item_idx
    FROM (SELECT DISTINCT product_id FROM earlier)
)
SELECT DISTINCT user_id, product_id, user_idx, item_idx
FROM latest
LEFT JOIN users USING (user_id)
LEFT JOIN items USING (product_id)
