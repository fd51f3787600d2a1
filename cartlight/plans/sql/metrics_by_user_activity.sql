-- Mean metrics of dot-product lists for cold, frequent and occasional users.
WITH truth AS (
    SELECT DISTINCT user_id, product_id
    FROM last_lines
    JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
scores AS (
    SELECT user_id, product_id, list_dot_product(u.vector, i.vector) AS score
    FROM (SELECT user_id, embedding::DOUBLE[] AS vector FROM user_vectors) AS u,
        (SELECT product_id, embedding::DOUBLE[] AS vector FROM item_vectors) AS i
),
lists AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank,
        product_id,
        score
    FROM scores
    QUALIFY rank <= 10
),
relevant AS (
    SELECT user_id, count(*) AS n_relevant FROM truth GROUP BY user_id
),
hits AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS so_far
    FROM lists
    JOIN truth USING (user_id, product_id)
),
cutoffs AS (
    SELECT *, 10 AS k FROM relevant
),
per_user AS (
    SELECT c.user_id, k,
        count(rank) / k AS precision_at_k,
        count(rank) / n_relevant AS recall_at_k,
        coalesce(sum(1 / log2(rank + 1)), 0)
            / list_sum([1 / log2(place + 2) FOR place IN range(least(n_relevant, k))]) AS ndcg_at_k,
        coalesce(sum(so_far / rank), 0) / least(n_relevant, k) AS ap_at_k
    FROM cutoffs AS c
    LEFT JOIN hits AS h ON h.user_id = c.user_id AND h.rank <= c.k
    GROUP BY c.user_id, k, n_relevant
),
activity AS (
    SELECT user_id, count(*) AS n_orders FROM shop_orders GROUP BY user_id
)
SELECT
    CASE
        WHEN embedding IS NULL THEN 'cold' WHEN n_orders >= 5 THEN 'frequent' ELSE 'occasional'
    END AS segment,
    count(*) AS test_users,
    avg(precision_at_k) AS precision_at_k,
    avg(recall_at_k) AS recall_at_k,
    avg(ndcg_at_k) AS ndcg_at_k,
    avg(ap_at_k) AS map_at_k
FROM per_user
JOIN activity USING (user_id)
LEFT JOIN user_vectors USING (user_id)
GROUP BY segment
