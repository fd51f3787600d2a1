-- The earlier orders' indices, followed by those of the ids new in the last orders.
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
old_ids AS (
    SELECT 'user' AS side, user_id AS original_id FROM earlier
    UNION
    SELECT 'item', product_id FROM earlier
),
last_ids AS (
    SELECT 'user' AS side, user_id AS original_id FROM latest
    UNION
    SELECT 'item', product_id FROM latest
),
ids AS (
    SELECT *, false AS is_new FROM old_ids
    UNION ALL
    SELECT *, true FROM (FROM last_ids EXCEPT FROM old_ids)
)
SELECT side, original_id,
    row_number() OVER (PARTITION BY side ORDER BY is_new, original_id) - 1 AS idx,
    is_new
FROM ids
