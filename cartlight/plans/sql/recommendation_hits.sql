-- Dot-product lists, marked where the user's last order has the product.
WITH truth AS (
    SELECT DISTINCT user_id, product_id
    FROM last_lines
    JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
relevant AS (
    SELECT user_id, count(*) AS n_relevant FROM truth GROUP BY user_id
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
)
SELECT l.user_id, rank, l.product_id,
    t.user_id IS NOT NULL AS is_hit,
    count(t.user_id) OVER (PARTITION BY l.user_id ORDER BY rank) AS hits_so_far,
    n_relevant
FROM lists AS l
JOIN relevant AS r ON r.user_id = l.user_id
LEFT JOIN truth AS t ON t.user_id = l.user_id AND t.product_id = l.product_id
