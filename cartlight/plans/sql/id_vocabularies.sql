-- Gap-free indices of purchasing users and purchased products.
WITH bought AS (
    SELECT l.*, o.user_id, o.order_dow, o.order_hour_of_day
    FROM (FROM prior_lines UNION ALL FROM last_lines) AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
),
ids AS (
    SELECT 'user' AS side, user_id AS original_id FROM bought
    UNION
    SELECT 'item', product_id FROM bought
)
SELECT *, row_number() OVER (PARTITION BY side ORDER BY original_id) - 1 AS idx FROM ids
