-- Purchases per pair, with the totals of its user and its product.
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
)
SELECT * FROM totals
