-- The findings of the exploratory study.
WITH sold AS (
    SELECT product_id, count(*) AS purchases
    FROM prior_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
ranked AS (
    SELECT *,
        row_number() OVER (ORDER BY purchases DESC, product_id) <= count(*) OVER () // 10 AS is_top
    FROM sold
),
recency AS (
    SELECT user_id,
        count(*) AS n_orders,
        last(days_since_prior_order ORDER BY order_number NULLS LAST, order_id)
            FILTER (WHERE isfinite(days_since_prior_order)) AS last_gap
    FROM shop_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
last_baskets AS (
    SELECT count(product_id) AS x
    FROM last_lines
    JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
sizes AS (
    SELECT (SELECT count(*) FROM recency) AS n_users,
        (SELECT count(*) FROM products) AS n_products,
        (SELECT count(*) FROM prior_lines) AS n_lines
)
SELECT *,
    1 - n_lines / nullif(n_users * n_products, 0) AS sparsity,
    (SELECT count(*) FROM recency WHERE n_orders >= 5) AS frequent_users,
    (SELECT count(*) FROM sold WHERE purchases >= 5) AS frequent_products,
    (SELECT count(*) FROM recency WHERE last_gap <= 30) AS active_users,
    (SELECT avg(reordered) FROM prior_lines) AS reorder_rate,
    (SELECT sum(if(is_top, purchases, 0)) / sum(purchases) FROM ranked) AS top_tenth_share,
    (SELECT quantile_cont(x, 0.5) FROM last_baskets) AS median_last_basket
FROM sizes
