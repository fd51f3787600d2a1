-- The matrix's size under each pair of activity thresholds.
WITH bought AS (
    SELECT l.*, o.user_id, o.order_dow, o.order_hour_of_day
    FROM (FROM prior_lines UNION ALL FROM last_lines) AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
),
counts AS (
    SELECT user_id, product_id, count(*) AS purchases FROM bought GROUP BY ALL
),
totals AS (
    SELECT *,
        sum(purchases) OVER (PARTITION BY user_id)::BIGINT AS user_purchases,
        sum(purchases) OVER (PARTITION BY product_id)::BIGINT AS product_purchases
    FROM counts
),
grid AS (
    SELECT u::BIGINT AS min_user, i::BIGINT AS min_item
    FROM (VALUES (1, 1), (1, 5), (5, 1), (5, 5)) AS pairs(u, i)
)
SELECT min_user, min_item,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_items,
    count(user_id) AS n_cells,
    coalesce(sum(purchases), 0)::BIGINT AS purchases,
    n_cells / nullif(n_users * n_items, 0) AS density
FROM grid
LEFT JOIN totals ON user_purchases >= min_user AND product_purchases >= min_item
GROUP BY min_user, min_item
