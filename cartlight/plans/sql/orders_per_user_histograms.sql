-- Orders per user: everyone in 50 bins, and those with up to 30 orders in 30.
WITH per_user AS (
    SELECT count(*) AS x FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
),
measured AS (
    SELECT 'all' AS scope, 50 AS b, x FROM per_user
    UNION ALL
    SELECT 'up_to_30', 30, x FROM per_user WHERE x <= 30
),
span AS (
    SELECT scope, b,
        min(x) - if(min(x) = max(x), 0.5, 0)::DOUBLE AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0)::DOUBLE AS hi
    FROM measured
    GROUP BY scope, b
),
filled AS (
    SELECT scope, least(floor(b * (x - lo) / (hi - lo)), b - 1)::BIGINT AS bin, count(*) AS n
    FROM measured
    JOIN span USING (scope, b)
    GROUP BY ALL
),
bins AS (
    SELECT *, unnest(range(b)) AS bin FROM span
)
SELECT scope, bin,
    lo + bin * (hi - lo) / b AS bin_start,
    lo + (bin + 1) * (hi - lo) / b AS bin_end,
    coalesce(n, 0) AS n
FROM bins
LEFT JOIN filled USING (scope, bin)
