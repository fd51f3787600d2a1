-- Baskets of at most 40 products, in 40 bins.
WITH measured AS (
    SELECT count(product_id) AS x FROM prior_lines WHERE order_id IS NOT NULL GROUP BY order_id
    HAVING x <= 40
),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0)::DOUBLE AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0)::DOUBLE AS hi
    FROM measured
    HAVING count(*) > 0
),
filled AS (
    SELECT least(floor(40 * (x - lo) / (hi - lo)), 39)::BIGINT AS bin, count(*) AS n
    FROM measured, span
    GROUP BY ALL
),
bins AS (
    SELECT lo, hi, unnest(range(40)) AS bin FROM span
)
SELECT bin,
    lo + bin * (hi - lo) / 40 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 40 AS bin_end,
    coalesce(n, 0) AS n
FROM bins
LEFT JOIN filled USING (bin)
