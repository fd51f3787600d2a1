-- The distribution of the products' reorder rates.
WITH measured AS (
    SELECT avg(reordered) AS x FROM prior_lines WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x)::DOUBLE AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.50) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x)::DOUBLE AS maximum,
    (SELECT avg(reordered) FROM prior_lines) AS overall_rate
FROM measured
