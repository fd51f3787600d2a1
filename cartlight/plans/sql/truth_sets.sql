-- Each test user's relevant products.
WITH truth AS (
    SELECT DISTINCT user_id, product_id FROM pair_labels WHERE fold = 'test' AND label = 1
)
SELECT user_id, list(product_id ORDER BY product_id) AS product_ids, count(*) AS n_relevant
FROM truth
GROUP BY user_id
