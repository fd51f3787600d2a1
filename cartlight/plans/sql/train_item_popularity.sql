-- The training catalogue with label counts and popularity ranks.
WITH counts AS (
    SELECT product_id,
        count(*) FILTER (WHERE label = 1) AS positives,
        count(*) FILTER (WHERE label = 0) AS negatives
    FROM pair_labels
    WHERE fold = 'train'
    GROUP BY product_id
)
SELECT *, row_number() OVER (ORDER BY positives DESC, product_id) AS rank FROM counts
