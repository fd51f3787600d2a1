-- How many users are active within 30 days.
WITH recency AS (
    SELECT user_id,
        count(*) AS n_orders,
        last(days_since_prior_order ORDER BY order_number NULLS LAST, order_id)
            FILTER (WHERE isfinite(days_since_prior_order)) AS last_gap
    FROM shop_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT count(*) AS n_users,
    count(*) FILTER (WHERE last_gap <= 30) AS active_users,
    active_users / nullif(n_users, 0) AS active_share
FROM recency
