-- Each user's ten products with the highest dot product.
WITH scores AS (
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
SELECT * FROM lists
