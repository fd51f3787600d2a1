"""Tests for exact-size samples and splits, and global row numbering."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, expr
from cartlight.operators import sampling
from cartlight.operators.ordering import with_position, with_rank_in_group
from cartlight.operators.sampling import SplitSettings, sample_fraction, split_rows
from tests.support import create_dataframe, records, sql, collect_sorted_tuples

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def split_sizes(n):
    return +Counter(test=n // 10, val=n // 10, train=n - 2 * (n // 10))


@pytest.fixture
def rows(spark):
    """Return 900 rows: a third are duplicates of one row, and some differ only in null position."""
    values = (
        [(1, 1)] * 300
        + [(None, 5), (5, None), (None, None)]
        + [(n, 0) for n in range(597)]
    )
    return create_dataframe(spark, values, "a long, b long")


@pytest.mark.parametrize(
    ("fraction", "size"), [(0.0001, 0), (0.29, 261), (0.9999, 900), (1, 900)]
)
def test_samples_exact_size_without_replacement(rows, fraction, size):
    sample = collect_sorted_tuples(sample_fraction(rows, fraction))
    assert len(sample) == size
    assert Counter(sample) <= Counter(collect_sorted_tuples(rows))


def test_duplicate_rows_are_sampled_individually(rows):
    assert 125 < collect_sorted_tuples(sample_fraction(rows, 0.5)).count((1, 1)) < 175


def test_split_depends_on_seed_but_not_partitioning(rows, configured):
    baseline = collect_sorted_tuples(split_rows(rows))
    with configured(MANY_PARTITIONS):
        assert (
            collect_sorted_tuples(
                split_rows(rows.repartition(5).sortWithinPartitions(desc("a")))
            )
            == baseline
        )
    assert collect_sorted_tuples(split_rows(rows, SplitSettings(seed=1))) != baseline


def test_large_table_code_path_gives_the_same_split(rows, monkeypatch):
    settings = SplitSettings(0.5, 0.2, 0.3)
    expected = collect_sorted_tuples(split_rows(rows, settings))
    assert Counter(split for *_, split in expected) == {
        "train": 225,
        "val": 90,
        "test": 135,
    }
    monkeypatch.setattr(sampling, "PREFIX_BITS", 2)
    monkeypatch.setattr(sampling, "MAX_FETCHED_TICKETS", 5)
    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 7)
    assert collect_sorted_tuples(split_rows(rows, settings)) == expected


def test_sampling_is_uniform_across_the_table(spark):
    sample = sample_fraction(spark.range(50_000), 0.2)
    for bucket_expr in ("id div 5000", "id % 10"):
        assert all(
            880 < n < 1120
            for _, n in sample.groupBy(expr(bucket_expr)).count().collect()
        )


@pytest.mark.parametrize(
    "settings",
    [{"val_fraction": 0.5}, {"test_fraction": 0.5}, {"fraction": 0}, {"fraction": 1.1}],
)
def test_invalid_fractions_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        SplitSettings(**settings)


def test_positions_and_running_totals_span_partitions(spark, configured):
    values = [(n, n * n % 7) for n in range(200)]
    with configured(MANY_PARTITIONS):
        df = create_dataframe(spark, values, "id long, weight long")
        actual = records(with_position(df, [desc("weight"), "id"], "weight"))
    sorted_rows = sorted(values, key=lambda row: (-row[1], row[0]))
    totals = accumulate(weight for _, weight in sorted_rows)
    numbered = enumerate(zip(sorted_rows, totals, strict=True))
    expected = [(*row, n, total) for n, (row, total) in numbered]
    assert collect_sorted_tuples(actual) == sorted(expected)


def test_ranks_restart_in_groups_that_span_partitions(spark, configured):
    group_sizes = {"hot": 150, "a": 3, "z": 1}
    values = [(name, n) for name, size in group_sizes.items() for n in range(size)]
    with configured(MANY_PARTITIONS):
        ranked = collect_sorted_tuples(
            with_rank_in_group(
                create_dataframe(spark, values, "g string, n long"), "g", ["n"]
            )
        )
    assert ranked == sorted((name, n, n + 1) for name, n in values)
