-- The distribution of orders per user.
WITH measured AS (
    SELECT count(*) AS x FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x)::DOUBLE AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.50) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x)::DOUBLE AS maximum,
    count(*) FILTER (WHERE x >= 5) AS at_least_5,
    at_least_5 / nullif(n, 0) AS at_least_5_share
FROM measured
