"""Test how a multi-block catalogue is partitioned across tasks."""

from cartlight.operators import catalogue
from tests.support import create_dataframe, collect_sorted_tuples


def test_large_catalogue_is_not_replicated_for_few_users(spark, monkeypatch):
    by_shard, row_counts = catalogue.by_shard, []

    def count_and_partition(df, n_shards):
        row_counts.append(df.count())
        return by_shard(df, n_shards)

    monkeypatch.setattr(catalogue, "by_shard", count_and_partition)
    monkeypatch.setattr(catalogue, "ITEMS_PER_BLOCK", 500)
    items = spark.range(1_000).selectExpr(
        "id as product_id", "array(float(id)) as embedding"
    )
    users = create_dataframe(
        spark, [(1, [1.0]), (2, [-1.0])], "user_id long, embedding array<float>"
    )
    seen_items = create_dataframe(
        spark, [(1, 999), (2, 1)], "user_id long, product_id long"
    )
    recommendations = catalogue.Catalogue(items).top_k(users, 2, seen_items)
    assert collect_sorted_tuples(recommendations.drop("scores")) == [
        (1, [998, 997]),
        (2, [0, 2]),
    ]
    assert max(row_counts) == 1_000
