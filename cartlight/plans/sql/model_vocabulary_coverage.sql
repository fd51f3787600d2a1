-- The ids that the model and today's purchases do and do not share.
WITH bought AS (
    SELECT l.*, o.user_id, o.order_dow, o.order_hour_of_day
    FROM (FROM prior_lines UNION ALL FROM last_lines) AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
),
purchased AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS purchases FROM bought GROUP BY user_id
    UNION ALL
    SELECT 'item', product_id, count(*) FROM bought GROUP BY product_id
),
known AS (
    SELECT 'user' AS side, user_id AS id, true AS is_known FROM user_vectors
    UNION ALL
    SELECT 'item', product_id, true FROM item_vectors
),
ids AS (
    SELECT * FROM purchased FULL JOIN known USING (side, id)
)
SELECT side,
    count(is_known) AS in_model,
    count(purchases) AS in_purchases,
    count(purchases) FILTER (WHERE is_known IS NULL) AS cold,
    count(is_known) FILTER (WHERE purchases IS NULL) AS stale,
    sum(if(is_known, 0, purchases)) / sum(purchases) AS cold_share
FROM (VALUES ('user'), ('item')) AS sides(side)
LEFT JOIN ids USING (side)
GROUP BY side
