-- Days between orders, in 30 bins.
WITH measured AS (
    SELECT days_since_prior_order AS x FROM shop_orders WHERE isfinite(days_since_prior_order)
),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0)::DOUBLE AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0)::DOUBLE AS hi
    FROM measured
    HAVING count(*) > 0
),
filled AS (
    SELECT least(floor(30 * (x - lo) / (hi - lo)), 29)::BIGINT AS bin, count(*) AS n
    FROM measured, span
    GROUP BY ALL
),
bins AS (
    SELECT lo, hi, unnest(range(30)) AS bin FROM span
)
SELECT bin,
    lo + bin * (hi - lo) / 30 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 30 AS bin_end,
    coalesce(n, 0) AS n
FROM bins
LEFT JOIN filled USING (bin)
