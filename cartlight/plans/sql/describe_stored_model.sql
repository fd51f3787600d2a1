-- Each stored network's layer widths and learned parameters, without and with the embeddings.
WITH networks AS (
    SELECT network,
        list(len(bias) ORDER BY layer) AS widths,
        sum(len(bias) * (len(weights[1]) + 1) + coalesce(len(norm.gain) + len(norm.shift), 0))::BIGINT
            AS network_parameters
    FROM net_layers
    GROUP BY network
), embeddings AS (
    SELECT embedding FROM user_vectors UNION ALL SELECT embedding FROM item_vectors
)
SELECT network,
    (SELECT count(*) FROM user_vectors) AS n_users,
    (SELECT count(*) FROM item_vectors) AS n_items,
    widths,
    network_parameters,
    network_parameters + (SELECT coalesce(sum(len(embedding)), 0) FROM embeddings)::BIGINT
        AS parameters
FROM networks
