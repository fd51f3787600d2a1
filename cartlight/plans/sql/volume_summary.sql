-- Table sizes and the sparsity of the user-product matrix.
WITH sizes AS (
    SELECT count(DISTINCT user_id) AS n_users,
        count(*) AS n_orders,
        (SELECT count(*) FROM products) AS n_products,
        (SELECT count(*) FROM prior_lines) AS n_lines
    FROM shop_orders
)
SELECT *, n_lines / nullif(n_users * n_products, 0) AS density, 1 - density AS sparsity FROM sizes
