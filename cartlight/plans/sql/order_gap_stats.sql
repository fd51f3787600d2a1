-- The distribution of days between orders.
WITH measured AS (
    SELECT days_since_prior_order AS x FROM shop_orders WHERE isfinite(days_since_prior_order)
)
SELECT count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x)::DOUBLE AS minimum,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.50) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x)::DOUBLE AS maximum,
    count(*) FILTER (WHERE x <= 30) AS within_30,
    within_30 / nullif(n, 0) AS within_30_share
FROM measured
