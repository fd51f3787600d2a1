"""Tests for the query plan and partitioning properties that jobs need to scale."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from cartlight.models.stored import StoredModel
from cartlight.operators import lookup, pair_scores, sharding
from cartlight.operators.components import connected_components
from cartlight.plans import (
    features,
    monitoring,
    versions,
)
from cartlight.session import set_defaults
from cartlight.sources.scratch import materialize
from cartlight.sources.tables import Tables
from cartlight.streaming.upkeep import sum_within_partitions
from tests.support import assert_records_equal, create_dataframe, collect_sorted_tuples

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_skewed_dataframe(spark, n_rows):
    """Return a DataFrame in which about a third of the rows have key 0."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id div 8) as key", "id"
    )


def test_scoring_selected_users_keeps_parallelism_after_small_join(spark, medium):
    tables = Tables(spark, medium)
    buyers = tables["last_lines"].join(tables["shop_orders"], "order_id")
    recommendations = StoredModel.load(spark, medium).recommend(1, buyers)
    n_partitions = recommendations.select(spark_partition_id()).distinct().count()
    assert n_partitions == sharding.task_count(spark)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_hot_key_is_split_across_shards(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(sharding, "MAX_SHARD_ROWS", 1000)
    rows = collect_sorted_tuples(
        sharding.with_shard(make_skewed_dataframe(spark, 30_000), "key", 30_000)
    )
    shard_sizes = Counter(shard for _, _, shard, _ in rows)
    assert shard_sizes.total() == 30_000 and max(shard_sizes.values()) < 1500
    assert {key for key, _, _, is_split in rows if is_split} == {0}


def test_persisted_shards_are_not_reshuffled(spark, capsys):
    def make_sharded_df(n_rows):
        return spark.range(n_rows).selectExpr("int(id % 5) as shard", "id")

    with sharding.held_by_shard(make_sharded_df(100), 5) as persisted:
        cogrouped = persisted.cogroup(sharding.by_shard(make_sharded_df(10), 5))
        result_df = cogrouped.applyInArrow(
            lambda left, _: left.select(["id"]), "id long"
        )
        assert "ENSURE_REQUIREMENTS" not in get_query_plan(result_df, capsys)
        assert result_df.count() == 100


def test_hot_key_is_aggregated_to_one_row_per_partition(spark):
    df = make_skewed_dataframe(spark, 3000)
    partial_sums = sum_within_partitions(df, ["key"])
    assert partial_sums.filter("key = 0").count() == 4
    assert collect_sorted_tuples(
        partial_sums.groupBy("key").sum("id")
    ) == collect_sorted_tuples(df.groupBy("key").sum("id"))


def test_defaults_do_not_override_explicit_config(spark, configured):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(config_key) == "true"
    with configured({config_key: "false"}):
        set_defaults(spark)
        assert spark.conf.get(config_key) == "false"


def test_features_scan_and_join_each_table_once(spark, small, capsys, configured):
    with configured(NO_BROADCASTS):
        plan = get_query_plan(features.user_features_raw(spark, small), capsys)
    node_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (
        node_counts["Scan"],
        node_counts["SortMergeJoin"],
        node_counts["Exchange"],
    ) == (3, 1, 4)


def test_pair_scoring_shuffles_only_for_joins(
    spark, small, capsys, configured, monkeypatch
):
    monkeypatch.setattr(pair_scores, "MAX_BROADCAST_VECTORS", 0)
    with configured(NO_BROADCASTS):
        plan = get_query_plan(monitoring.score_pairs_by_network(spark, small), capsys)
    assert "REPARTITION" not in plan and plan.count("ENSURE_REQUIREMENTS") == 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_plain_join_and_balances_partitions(
    spark, configured, monkeypatch, how
):
    monkeypatch.setattr(lookup, "HOT_KEYS", 3)
    df = make_skewed_dataframe(spark, 6_000).withColumn(
        "key", expr("if(id % 3 = 1, null, key)")
    )
    lookup_df = spark.range(0, 600, 2).selectExpr("id as key", "-id as value")
    with configured(NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.skew_aware_join(df, lookup_df, "key", how=how)
        assert_records_equal(joined_df, df.join(lookup_df, "key", how))
        assert (
            max(
                n
                for _, n in collect_sorted_tuples(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            )
            <= 1_010
        )


def test_key_range_pruning_skips_pages_of_a_sorted_table(spark):
    sorted_df = materialize(spark.range(-(10**6), 10**6).toDF("key").sort("key"))
    lookup_keys = [-999_999, 5, 700_000, 2**63 - 1, -(2**63), None]
    pruned_df = lookup.prune_by_key_ranges(
        sorted_df,
        create_dataframe(spark, [(key,) for key in lookup_keys], "key long"),
        "key",
    )
    assert set(lookup_keys[:3]) <= {row["key"] for row in pruned_df.collect()}
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.05 * 2 * 10**6
    sparse_keys_df = sorted_df.filter("key % 9973 = 0")
    assert sparse_keys_df.subtract(
        lookup.prune_by_key_ranges(sorted_df, sparse_keys_df, "key")
    ).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    ids = random.Random(2).sample(range(-500, 500), 400)
    path, star = ids[:200], ids[200:]
    edges = [*zip(path, path[1:]), *((star[0], node) for node in star), (999, 999)]
    expected = sorted(
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_dataframe(spark, edges, "a long, b long"))
        )
        == expected
    )
