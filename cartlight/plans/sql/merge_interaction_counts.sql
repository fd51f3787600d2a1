-- Purchases per pair, in all and before the latest week's deliveries.
WITH counts AS (
    SELECT user_id, product_id,
        count(*) FILTER (
            WHERE greatest(l.loaded_at, o.loaded_at)
                <= (SELECT max(loaded_at) - INTERVAL 168 HOUR FROM shop_orders)
        ) AS old_purchases,
        count(*) AS purchases
    FROM (FROM prior_lines UNION ALL FROM last_lines) AS l
    JOIN shop_orders AS o USING (order_id)
    WHERE l.product_id IS NOT NULL AND o.user_id IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT *,
    CASE old_purchases
        WHEN 0 THEN 'inserted' WHEN purchases THEN 'unchanged' ELSE 'updated'
    END AS outcome
FROM counts
