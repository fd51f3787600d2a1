-- Products by the logarithm of their purchases, in 50 bins.
WITH measured AS (
    SELECT ln(1 + count(*)) AS x FROM prior_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0)::DOUBLE AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0)::DOUBLE AS hi
    FROM measured
    HAVING count(*) > 0
),
filled AS (
    SELECT least(floor(50 * (x - lo) / (hi - lo) + 1e-11), 49)::BIGINT AS bin, count(*) AS n
    FROM measured, span
    GROUP BY ALL
),
bins AS (
    SELECT lo, hi, unnest(range(50)) AS bin FROM span
)
SELECT bin,
    lo + bin * (hi - lo) / 50 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
    coalesce(n, 0) AS n
FROM bins
LEFT JOIN filled USING (bin)
