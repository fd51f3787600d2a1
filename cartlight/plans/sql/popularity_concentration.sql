-- How much the top tenth of products sell.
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
)
SELECT count(*) AS n_products,
    coalesce(sum(purchases), 0)::BIGINT AS purchases,
    count(*) // 10 AS top_products,
    coalesce(sum(ranked.purchases) FILTER (WHERE is_top), 0)::BIGINT AS top_purchases,
    top_purchases / sum(ranked.purchases) AS top_share,
    count(*) FILTER (WHERE ranked.purchases >= 5) AS at_least_5,
    at_least_5 / nullif(n_products, 0) AS at_least_5_share
FROM ranked
