"""Brute-force reference implementations of scoring and ranking metrics, using no library code."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from tests.support import sql, collect_sorted_tuples

ACTIVATIONS = {
    "relu": lambda x: np.maximum(x, 0),
    "gelu": lambda x: x
    * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))
    / 2,
    "tanh": np.tanh,
    "none": lambda x: x,
}


class ReferenceModel:
    def __init__(self, data_dir):
        self.users, self.items = (
            {
                key: np.array(vector)
                for key, vector in collect_sorted_tuples(sql(data_dir, f"FROM {table}"))
            }
            for table in ("user_vectors", "item_vectors")
        )
        self.networks = defaultdict(list)
        for layer in sql(data_dir, "FROM net_layers ORDER BY layer"):
            self.networks[layer["network"]].append(
                layer | {"weights": np.array(layer["weights"])}
            )

    def logits(self, user, products, network="serving"):
        """Return the network's logits, or dot products if ``network`` is None."""
        vectors = np.array([self.items[product] for product in products])
        if network is None:
            return (vectors * self.users[user]).sum(axis=1)
        x = np.hstack([np.tile(self.users[user], (len(products), 1)), vectors])
        for layer in self.networks[network]:
            x = np.einsum("pi,ui->pu", x, layer["weights"]) + layer["bias"]
            if norm := layer["norm"]:
                x = (x - norm["mean"]) / np.sqrt(np.array(norm["variance"]) + 0.00001)
                x = x * norm["gain"] + norm["shift"]
            x = ACTIVATIONS[layer["activation"]](x)
        return x[:, 0]

    def top(self, user, k, network="serving", exclude=()):
        """Return the user's top-k (product, logit) pairs, or an empty list for an unknown user."""
        products = [product for product in self.items if product not in exclude]
        if user not in self.users or not products:
            return []
        scored = zip(
            products, self.logits(user, products, network).tolist(), strict=True
        )
        return sorted(scored, key=lambda entry: (-entry[1], entry[0]))[:k]

    def listed(self, user, k, network="serving"):
        return [product for product, _ in self.top(user, k, network)]

    def rows(self, users, k, network="serving", seen=None):
        return [
            {
                "user_id": user,
                "rank": rank,
                "product_id": product,
                "score": sigmoid(logit),
            }
            for user in users
            for rank, (product, logit) in enumerate(
                self.top(user, k, network, (seen or {}).get(user, ())), start=1
            )
        ]


def sigmoid(logit):
    return (1 + math.tanh(logit / 2)) / 2


def sets_by_user(data_dir, query):
    products_by_user = defaultdict(set)
    for row in sql(data_dir, query):
        products_by_user[row["user_id"]].add(row["product_id"])
    return dict(products_by_user)


def user_metrics(recommended, relevant, k):
    ranks = [
        rank
        for rank, product in enumerate(recommended[:k], start=1)
        if product in relevant
    ]
    max_hits = min(len(relevant), k)
    ideal_dcg = sum(1 / math.log2(rank + 1) for rank in range(1, max_hits + 1))
    return {
        "n_relevant": len(relevant),
        "hits": len(ranks),
        "precision_at_k": len(ranks) / k,
        "recall_at_k": len(ranks) / len(relevant),
        "ndcg_at_k": sum(1 / math.log2(rank + 1) for rank in ranks) / ideal_dcg,
        "ap_at_k": sum(hit / rank for hit, rank in enumerate(ranks, start=1))
        / max_hits,
    }


def mean_metrics(recommend, ground_truth, k):
    per_user = [
        user_metrics(recommend(user), relevant, k)
        for user, relevant in ground_truth.items()
    ]

    def mean(name):
        return (
            sum(metrics[name] for metrics in per_user) / len(per_user)
            if per_user
            else None
        )

    means = {
        name: mean(name) for name in ("precision_at_k", "recall_at_k", "ndcg_at_k")
    }
    return {"test_users": len(per_user), **means, "map_at_k": mean("ap_at_k")}


def read_recommendations(path):
    """Read each user's ranked product IDs from a Parquet directory."""
    df = pd.read_parquet(path).sort_values("rank")
    return defaultdict(list, df.groupby("user_id")["product_id"].agg(list).to_dict())


def roc_auc(scores, labels):
    """Return the probability that a positive scores above a negative, counting ties as half."""
    labels = np.asarray(labels, bool)
    n_pos = labels.sum()
    rank_sum = pd.Series(scores).rank().to_numpy()[labels].sum()
    return (rank_sum - n_pos * (n_pos + 1) / 2) / n_pos / (len(labels) - n_pos)
