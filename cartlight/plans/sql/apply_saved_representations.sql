WITH bought AS (
    SELECT *
    FROM (SELECT *, false AS is_last FROM prior_lines UNION ALL SELECT *, true FROM last_lines)
    JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), kept AS (
    SELECT DISTINCT is_last, user_id, product_id FROM bought
    QUALIFY count(*) OVER (PARTITION BY is_last, user_id) >= 5
        AND count(*) OVER (PARTITION BY is_last, product_id) >= 5
), users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
    FROM kept WHERE NOT is_last GROUP BY user_id
), items AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS item_idx
    FROM kept WHERE NOT is_last GROUP BY product_id
), cells AS (
    SELECT user_id, list(item_idx ORDER BY item_idx) AS listed
    FROM kept JOIN users USING (user_id) JOIN items USING (product_id)
    WHERE is_last GROUP BY user_id
)
SELECT user_id, user_idx, coalesce(listed, []) AS item_indices,
    count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
    count(DISTINCT product_id) AS n_unique_items, avg(reordered) AS reorder_rate,
    avg(add_to_cart_order) AS avg_add_to_cart, avg(order_dow) AS avg_order_dow,
    avg(order_hour_of_day) AS avg_order_hour
FROM bought LEFT JOIN users USING (user_id) LEFT JOIN cells USING (user_id)
WHERE is_last
GROUP BY user_id, user_idx, listed
