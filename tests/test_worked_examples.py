"""Reports on made-up tables so small that every expected value is worked out by hand."""

import math

import pytest

from cartlight.plans import exploration, features, interactions, versions
from tests.support import records, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def grocer(tmp_path_factory):
    """User 1 has five orders, user 2 two. Product 0 sells five times, products 1 to 9 once."""
    gaps = [None, 2.0, 4.0, 6.0, 8.0]
    orders = [(order, 1, order, 0, 9, gap) for order, gap in enumerate(gaps, start=1)]
    orders += [(6, 2, 1, 6, 9, None), (7, 2, 2, 6, 20, 40.0)]
    prior = [(order, 0, 1, int(order in (2, 3, 4))) for order in (1, 2, 3, 4, 6)]
    prior += [(1, product, product + 1, 0) for product in range(1, 10)]
    tables = {
        "shop_orders": orders,
        "prior_lines": prior,
        "last_lines": [(5, 0, 1, 1), (7, 0, 1, 1), (7, 3, 2, 0)],
        "products": [
            (product, f"p{product}", 1, int(product > 2)) for product in range(14)
        ],
        "aisles": [(1, "all")],
        "departments": [(0, "fruit"), (1, "bread")],
    }
    return write_tables(tmp_path_factory.mktemp("grocer"), tables)


@pytest.fixture(scope="module")
def report(spark, grocer, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("report"))
    exploration.exploration_report(spark, grocer, folder)
    return lambda section: spark.read.parquet(f"{folder}/{section}")


def test_the_summary(report):
    assert records(report("summary")) == [
        {
            "n_users": 2,
            "n_products": 14,
            "n_lines": 14,
            "sparsity": 0.5,
            "frequent_users": 1,
            "frequent_products": 1,
            "active_users": 1,
            "reorder_rate": 3 / 14,
            "top_tenth_share": 5 / 14,
            "median_last_basket": 1.5,
        }
    ]


@pytest.mark.parametrize(
    ("section", "expected"),
    [
        ("volumes", {"n_users": 2, "n_orders": 7, "n_lines": 14, "density": 0.5}),
        ("orders_per_user", {"n": 2, "mean": 3.5, "std": math.sqrt(4.5), "p25": 2.75}),
        ("basket_sizes", {"n": 5, "mean": 2.8, "minimum": 1, "p75": 1, "maximum": 10}),
        (
            "order_gaps",
            {"n": 5, "mean": 12, "p25": 4, "p50": 6, "p75": 8, "within_30_share": 0.8},
        ),
        ("last_baskets", {"n": 2, "p50": 1.5, "max_recall_at_20": 1}),
        ("active_users", {"n_users": 2, "active_users": 1, "active_share": 0.5}),
        ("reorder_rate_spread", {"n": 10, "mean": 0.06, "p75": 0, "maximum": 0.6}),
        ("concentration", {"top_share": 5 / 14, "at_least_5": 1}),
    ],
)
def test_one_row_sections(report, section, expected):
    assert records(report(section).select(*expected)) == [pytest.approx(expected)]


def test_tabular_sections(report):
    def filled(section):
        return collect_sorted_tuples(report(section).filter("n > 0").select("bin", "n"))

    assert collect_sorted_tuples(report("weekdays")) == [
        (0, "Sunday", 5),
        (6, "Saturday", 2),
    ]
    assert collect_sorted_tuples(report("hours")) == [(9, 6), (20, 1)]
    assert collect_sorted_tuples(report("departments")) == [
        (1, "bread", 7),
        (2, "fruit", 7),
    ]
    assert filled("order_gap_bins") == [(0, 1), (1, 1), (3, 1), (4, 1), (29, 1)]
    assert filled("basket_size_bins") == [(0, 4), (39, 1)]
    assert filled("popularity_bins") == [(0, 9), (49, 1)]
    gaps = report("nulls").filter("column_name = 'days_since_prior_order'")
    assert collect_sorted_tuples(gaps.select("n_rows", "n_nulls")) == [(7, 2)]
    assert all(report(section.__name__).count() for section in exploration.SECTIONS)


def test_single_jobs_return_their_sections(spark, grocer, report):
    assert collect_sorted_tuples(
        exploration.top_departments(spark, grocer)
    ) == collect_sorted_tuples(report("departments"))
    concentration = exploration.popularity_concentration(spark, grocer)
    assert collect_sorted_tuples(concentration) == collect_sorted_tuples(
        report("concentration")
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            features.user_features_raw,
            [
                (1, 5, 14, 10, 4 / 14, 59 / 14, 0, 9),
                (2, 2, 3, 2, 1 / 3, 4 / 3, 6, 49 / 3),
            ],
        ),
        (features.user_last_gap, [(1, 5, 8, True), (2, 2, 40, False)]),
        (
            interactions.binary_user_rows,
            [(1, 0, list(range(10)), 10, 10), (2, 1, [0, 3], 2, 10)],
        ),
        (interactions.encode_last_orders, [(1, 0, 0, 0), (2, 0, 1, 0), (2, 3, 1, 3)]),
        (interactions.matrix_of_last_orders, [(0, 0, 1), (1, 0, 1), (1, 3, 1)]),
        (interactions.activity_core, [(1, 0, 5)]),
        (
            interactions.matrix_shape_by_threshold,
            [
                (1, 1, 2, 10, 12, 17, 0.6),
                (1, 5, 2, 1, 2, 7, 1),
                (5, 1, 1, 10, 10, 14, 1),
                (5, 5, 1, 1, 1, 5, 1),
            ],
        ),
    ],
)
def test_jobs_on_the_purchases(spark, grocer, job, expected):
    assert collect_sorted_tuples(job(spark, grocer)) == expected


@pytest.fixture
def runs(tmp_path):
    def run(version, patience, min_delta, *losses):
        log = [
            {"train_loss": 1 / epoch, "val_loss": loss, "epoch_time_s": 30.0}
            for epoch, loss in enumerate(losses, start=1)
        ]
        return (
            f"run-{version}",
            "m",
            version,
            "None",
            None,
            None,
            None,
            patience,
            min_delta,
            log,
        )

    stalled = run(1, 2, 0.1, 1.0, 0.5, 0.45, 0.6, 0.1)
    rows = [stalled, run(2, None, None, math.nan, 0.3), run(3, 1, 0.0)]
    return write_tables(tmp_path, {"model_versions": rows})


def test_early_stops(spark, runs):
    columns = "run_id", "epochs_run", "best_epoch", "best_val_loss", "early_stopped"
    assert collect_sorted_tuples(
        versions.early_stop_by_run(spark, runs).select(*columns)
    ) == [
        ("run-1", 4, 2, 0.5, True),
        ("run-2", 2, 2, 0.3, False),
        ("run-3", 0, 0, None, False),
    ]


def test_run_summaries(spark, runs):
    assert collect_sorted_tuples(
        versions.run_log_summary(spark, runs).drop("model_name", "version")
    ) == [
        ("run-1", 5, 0.2, 0.1, 2.5, 1),
        ("run-2", 2, 0.5, 0.3, 1.0, 2),
        ("run-3", 0, None, None, 0.0, 3),
    ]
