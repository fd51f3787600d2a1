-- Each product's share of repeat purchases.
SELECT product_id,
    count(reordered) AS total,
    coalesce(sum(reordered), 0)::BIGINT AS reorders,
    avg(reordered) AS reorder_rate
FROM prior_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
