-- The distribution of the last orders' sizes.
WITH measured AS (
    SELECT count(product_id) AS x
    FROM last_lines
    JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x)::DOUBLE AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.50) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x)::DOUBLE AS maximum,
    least(20, p50) / nullif(p50, 0) AS max_recall_at_20
FROM measured
