-- Features of the last orders on the scale of the earlier ones.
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
fitted AS (
    SELECT user_id,
        count(DISTINCT order_id) AS n_orders,
        count(*) AS n_items,
        count(DISTINCT product_id) AS n_unique_items,
        avg(reordered) AS reorder_rate,
        avg(add_to_cart_order) AS avg_add_to_cart,
        avg(order_dow) AS avg_order_dow,
        avg(order_hour_of_day) AS avg_order_hour
    FROM earlier
    GROUP BY user_id
),
features AS (
    SELECT user_id,
        count(DISTINCT order_id) AS n_orders,
        count(*) AS n_items,
        count(DISTINCT product_id) AS n_unique_items,
        avg(reordered) AS reorder_rate,
        avg(add_to_cart_order) AS avg_add_to_cart,
        avg(order_dow) AS avg_order_dow,
        avg(order_hour_of_day) AS avg_order_hour
    FROM latest
    GROUP BY user_id
),
scaling AS (
    SELECT
        avg(n_orders) AS mean_1,
        if(min(n_orders) = max(n_orders), 1, stddev_pop(n_orders)) AS dev_1,
        avg(n_items) AS mean_2,
        if(min(n_items) = max(n_items), 1, stddev_pop(n_items)) AS dev_2,
        avg(n_unique_items) AS mean_3,
        if(min(n_unique_items) = max(n_unique_items), 1, stddev_pop(n_unique_items)) AS dev_3,
        avg(reorder_rate) AS mean_4,
        if(min(reorder_rate) = max(reorder_rate), 1, stddev_pop(reorder_rate)) AS dev_4,
        avg(avg_add_to_cart) AS mean_5,
        if(min(avg_add_to_cart) = max(avg_add_to_cart), 1, stddev_pop(avg_add_to_cart)) AS dev_5,
        avg(avg_order_dow) AS mean_6,
        if(min(avg_order_dow) = max(avg_order_dow), 1, stddev_pop(avg_order_dow)) AS dev_6,
        avg(avg_order_hour) AS mean_7,
        if(min(avg_order_hour) = max(avg_order_hour), 1, stddev_pop(avg_order_hour)) AS dev_7
    FROM fitted
)
SELECT user_id,
    (n_orders - mean_1) / dev_1 AS n_orders,
    (n_items - mean_2) / dev_2 AS n_items,
    (n_unique_items - mean_3) / dev_3 AS n_unique_items,
    (reorder_rate - mean_4) / dev_4 AS reorder_rate,
    (avg_add_to_cart - mean_5) / dev_5 AS avg_add_to_cart,
    (avg_order_dow - mean_6) / dev_6 AS avg_order_dow,
    (avg_order_hour - mean_7) / dev_7 AS avg_order_hour
FROM features, scaling
