-- Each fold's label balance and balancing weights.
WITH counts AS (
    SELECT fold, label, count(*) AS n_rows FROM pair_labels GROUP BY ALL
)
SELECT *,
    n_rows / sum(n_rows) OVER (PARTITION BY fold) AS share,
    sum(n_rows) OVER (PARTITION BY fold) / (2 * n_rows) AS weight
FROM counts
