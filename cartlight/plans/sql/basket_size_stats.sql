-- The distribution of products per order.
WITH measured AS (
    SELECT count(product_id) AS x FROM prior_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x)::DOUBLE AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.50) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x)::DOUBLE AS maximum
FROM measured
