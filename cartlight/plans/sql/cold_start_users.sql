-- Users who ask for recommendations but have no embedding.
SELECT user_id,
    count(DISTINCT request_id) AS n_requests,
    min(requested_at) AT TIME ZONE 'UTC' AS first_requested_at,
    (SELECT count(*) FROM shop_orders AS o WHERE o.user_id = r.user_id) AS n_orders
FROM rec_requests AS r
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_vectors)
GROUP BY user_id
