"""Small synthetic test tables: a clean shop dataset and an edge-case dataset."""

import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np

START = datetime(2025, 3, 29, 22, 59, 59, 999_999, UTC)
DIM = 4

# Product names that exercise null handling, quoting, whitespace and Unicode edge cases.
NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "007",
    "\\N",
    '""',
    '"',
    "a,b",
    '"Soap", 9" tray',
    'back\\slash \\"cut\\" \\',
    "two\nlines",
    "two\r\nlines\r",
    "\n\n",
    "tab\there",
    "  padded  ",
    "#hash",
    "nul\0inside",
    "﻿mark",
    "Crème Crème 米 \U0001f350",
    "product_name",
    "long " * 3000,
]

USERS = [-7, 0, *range(1, 22), 2**53 + 1, 2**63 - 1]
PRODUCTS = [-3, 0, *range(10, 34), 2**53 + 1]


def make_small_shop_tables():
    """Return tables with three users, four products and six purchases, easy to verify by hand."""
    return {
        "shop_orders": [(71, 5, 1, 0, 9), (72, 6, 1, 4, 12), (73, 9, 1, 6, 21)],
        "prior_lines": [(71, 40, 1, 1), (71, 50, 2, 0), (72, 40, 1, 0)],
        "last_lines": [(73, 50, 1, 0), (73, 60, 2, 1), (73, 70, 3, 1)],
    }


def make_edge_case_tables():
    rng = random.Random(7)

    def maybe_replace(value, *replacements):
        return rng.choice(replacements) if rng.random() < 0.15 else value

    def sample_timestamp():
        return START + timedelta(
            hours=rng.randrange(600), microseconds=rng.randrange(2)
        )

    def sample_user_id():
        return 3 if rng.random() < 1 / 3 else rng.choice(USERS)

    def make_order_lines(count, order_ids, product_ids):
        rows = [
            (
                maybe_replace(rng.choice(order_ids), None, 999),
                maybe_replace(
                    10 if rng.random() < 1 / 3 else rng.choice(product_ids), None, 77
                ),
                maybe_replace(rng.randrange(1, 6), None, -1),
                maybe_replace(rng.randrange(2), None),
                sample_timestamp(),
            )
            for _ in range(count)
        ]
        return rows + rows[:9]

    orders = [
        (
            order_id,
            maybe_replace(sample_user_id(), None, 3),
            maybe_replace(rng.randrange(1, 4), None),
            maybe_replace(rng.randrange(7), None, 7, -1, 2**40),
            maybe_replace(rng.randrange(24), None, 24),
            rng.choice(
                [None, 0.0, -0.0, 0.5, 7.0, 30.0, 30.25, 90.0, math.nan, math.inf]
            ),
            sample_timestamp(),
        )
        for order_id in range(90)
    ]
    # User 40 has only nulls to average, 41 only lines with a null product, 42 only a last order.
    orders += [(100 + n, 40 + n, None, None, None, -math.inf, START) for n in range(3)]
    prior_lines = make_order_lines(260, range(70), PRODUCTS[:-4] + PRODUCTS[-1:])
    prior_lines += [(100, 88, None, None, START), (101, None, 1, 1, START)]
    last_lines = make_order_lines(70, range(66, 86), PRODUCTS) + [
        (101, None, 1, 0, START),
        (102, -9, 1, 0, START),
    ]

    folds = ["train", "train", "train", "val", "test"]
    labels = [
        (sample_user_id(), rng.choice(PRODUCTS), rng.randrange(2), rng.choice(folds))
        for _ in range(330)
    ]
    labels += labels[:12] + [
        (40, 10, 1, "train"),
        (500, 10, 1, "train"),
        (501, 600, 1, "test"),
    ]

    top_k_values = [None, None, 1, 3, 10, 50, 0, -1, 51, 2**40]
    requests = [
        (
            request_id,
            maybe_replace(sample_user_id(), None, 500),
            rng.choice(top_k_values),
            sample_timestamp(),
        )
        for request_id in range(60)
    ]
    return {
        "shop_orders": orders,
        "prior_lines": prior_lines,
        "last_lines": last_lines,
        "products": [
            (
                product_id,
                name,
                maybe_replace(product_id % 3, None, 9),
                maybe_replace(product_id % 6, None, 9),
            )
            for product_id, name in zip(PRODUCTS, NAMES, strict=False)
        ],
        "aisles": [(0, "tea"), (1, None), (2, "tea")],
        "departments": list(
            enumerate(["dairy", "Dairy", "dairy ", None, "dairy", "\U0001f350"])
        ),
        "pair_labels": labels,
        "rec_requests": requests + requests[::4],
        "model_versions": _make_model_versions(rng),
        **_make_model_tables(np.random.default_rng(7)),
    }


def _make_model_versions(rng):
    losses = [None, math.nan, math.inf, 0.9, 0.5, 0.5, 0.49995, 0.4999, 0.3]
    rows = []
    for run_index in range(40):
        history = [
            {
                name: rng.choice(losses)
                for name in ("train_loss", "val_loss", "epoch_time_s")
            }
            for _ in range(rng.choice([0, 1, 4, 9]))
        ]
        name = rng.choice(["ranker", "ranker", "Ranker", "ranker ", ""])
        stage = rng.choice(["None", "Staging", "Production", "production", "Archived"])
        early_stopping = rng.choice([None, 0, 1, 2, 5]), rng.choice(
            [None, 0.0, 0.1, -0.1, math.nan]
        )
        epochs = [*history, None] if run_index == 5 else history
        rows.append(
            (
                f"run-{run_index}",
                name,
                3 * run_index,
                stage,
                None,
                None,
                None,
                *early_stopping,
                epochs,
            )
        )
    return rows


def _make_model_tables(rng):
    def sample_vector(length):
        return rng.normal(size=length).astype(np.float32).tolist()

    def make_layers(name, hidden_sizes, activation, has_norm):
        for layer, (n_inputs, n_units) in enumerate(
            zip([2 * DIM, *hidden_sizes], [*hidden_sizes, 1], strict=True)
        ):
            is_hidden, norm = layer < len(hidden_sizes), None
            if is_hidden and has_norm:
                norm = {
                    param: sample_vector(n_units) for param in ("mean", "gain", "shift")
                }
                norm["variance"] = [0.0, *np.abs(sample_vector(n_units - 1))]
            weights = [sample_vector(n_inputs) for _ in range(n_units)]
            yield name, layer + 1, weights, sample_vector(n_units), norm, (
                activation if is_hidden else "none"
            )

    user_vectors = {
        user_id: sample_vector(DIM) for user_id in [*USERS[:4], *USERS[7:], 900]
    }
    user_vectors |= {0: [0.0] * DIM, 8: [1e6, -1e6, 3e5, 2.0]}
    item_vectors = {
        product_id: sample_vector(DIM)
        for product_id in [901, *PRODUCTS[:9], *PRODUCTS[11:]]
    }
    item_vectors |= {product_id: item_vectors[10] for product_id in (-3, 25, 33)}
    net_layers = [
        *make_layers("serving", [6, 3], "relu", True),
        *make_layers("smooth", [5, 4], "gelu", False),
        *make_layers("shallow", [4], "tanh", True),
        *make_layers("linear", [], "none", False),
    ]
    return {
        "user_vectors": list(user_vectors.items()),
        "item_vectors": list(item_vectors.items()),
        "net_layers": net_layers[::-1],
    }
