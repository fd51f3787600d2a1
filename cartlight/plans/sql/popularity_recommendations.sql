-- The ten most popular training products, for every labelled user.
WITH top_ten AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank,
        product_id,
        count(*) AS score
    FROM pair_labels
    WHERE fold = 'train' AND label = 1
    GROUP BY product_id
    QUALIFY rank <= 10
)
SELECT * FROM (SELECT DISTINCT user_id FROM pair_labels), top_ten
