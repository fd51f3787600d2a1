-- Products ranked by purchases, with their cumulative share.
WITH sold AS (
    SELECT product_id, count(*) AS purchases
    FROM prior_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT *,
    row_number() OVER best_first - 1 AS rank,
    sum(purchases) OVER best_first / sum(purchases) OVER () AS cumulative_share
FROM sold
WINDOW best_first AS (ORDER BY purchases DESC, product_id)
