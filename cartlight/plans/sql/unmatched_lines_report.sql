-- Lines by the first reason why they cannot be linked.
WITH lines AS (
    SELECT 'prior' AS source, * FROM prior_lines
    UNION ALL
    SELECT 'last', * FROM last_lines
),
outcomes AS (
    SELECT source,
        CASE
            WHEN l.order_id IS NULL OR l.product_id IS NULL THEN 'null_id'
            WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN o.user_id IS NULL THEN 'no_user'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            ELSE 'matched'
        END AS outcome,
        count(*) AS n_lines
    FROM lines AS l
    LEFT JOIN shop_orders AS o ON o.order_id = l.order_id
    LEFT JOIN products AS p ON p.product_id = l.product_id
    GROUP BY ALL
)
SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY source) AS share FROM outcomes
