"""Test CSV ingestion, column validation, scratch storage and keyed table upserts."""

import re
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlight.errors import MissingColumnError, MissingInputError
from cartlight.plans.deliveries import merge_interaction_counts
from cartlight.plans.ingest import ingest_csv_exports
from cartlight.sources import keyed_table, scratch
from cartlight.sources.csv_files import write_csv
from cartlight.sources.files import read_json, write_json
from cartlight.sources.keyed_table import KeyedTable
from cartlight.sources.schemas import RAW_TABLES, REQUIRED_COLUMNS
from cartlight.sources.tables import Tables
from tests.odd_tables import NAMES
from tests.support import (
    assert_records_equal,
    create_dataframe,
    records,
    sql,
    collect_sorted_tuples,
    write_rows,
)

ROW_SCHEMA = "id long, n long"


def test_ingest_preserves_values_and_quarantines_rows_with_null_ids(
    spark, folder, tmp_path, out, configured
):
    source = Tables(spark, folder)
    with configured({"spark.sql.session.timeZone": "Europe/Berlin"}):
        for name in RAW_TABLES:
            write_csv(source[name].repartition(3), f"{tmp_path}/{name}.csv")
    report = {
        row["table_name"]: row
        for row in records(ingest_csv_exports(spark, tmp_path, out))
    }

    for name in RAW_TABLES:
        accepted, rejected = [], []
        for row in records(source[name]):
            has_null_id = any(
                row[column] is None for column in REQUIRED_COLUMNS.get(name, ())
            )
            (rejected if has_null_id else accepted).append(row)
        assert_records_equal(Tables(spark, out)[name], accepted, tolerance=0)
        assert_records_equal(
            Tables(spark, f"{out}/quarantine")[name], rejected, tolerance=0
        )
        counts = (
            len(source[name].columns),
            len(accepted + rejected),
            len(accepted),
            len(rejected),
        )
        assert tuple(report[name].values()) == (name, *counts)


def test_csv_matches_columns_by_name_and_allows_extra_columns(spark, tmp_path):
    (tmp_path / "orders.csv").write_bytes(
        b'note,user_id,order_id\r\n"a\r\nb",7,1\r\n,,2\r\n'
    )
    assert collect_sorted_tuples(Tables(spark, tmp_path)["shop_orders"]) == [
        (1, 7, *[None] * 5),
        (2, *[None] * 6),
    ]


@pytest.mark.parametrize("line_break", ["", "\n", "\r"])
def test_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, configured, line_break
):
    single_line_names = [name for name in NAMES if not {"\n", "\r"} & set(name or "")]
    rows = list(enumerate([*single_line_names, f'"a"{line_break}"b"']))
    products_df = create_dataframe(spark, rows, "product_id long, product_name string")
    write_csv(products_df.coalesce(1), f"{tmp_path}/products.csv")
    with configured({"spark.sql.files.maxPartitionBytes": "4000"}):
        actual_df = Tables(spark, tmp_path)["products"].select(products_df.columns)
        assert collect_sorted_tuples(actual_df) == rows
        assert (actual_df.rdd.getNumPartitions() == 1) == bool(line_break)


def test_read_fails_on_type_mismatch(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "prior_lines.csv").write_text("order_id,product_id\n1,two\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Tables(spark, tmp_path)["prior_lines"].collect()


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_missing_column_error_includes_column_name(spark, tmp_path, suffix):
    writer = spark.range(1).toDF("order_id").write.format(suffix).option("header", True)
    writer.save(f"{tmp_path}/shop_orders.{suffix}")
    with pytest.raises(MissingColumnError, match="shop_orders.*user_id"):
        Tables(spark, tmp_path)["shop_orders"]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="aisles"):
        Tables(spark, tmp_path)["aisles"]


def test_write_json_overwrites_entire_document(spark, tmp_path):
    path = f"{tmp_path}/new/report.json"
    assert read_json(spark, path) is None
    for document in ({"text": "Crème " * 50}, [2**63]):
        write_json(spark, path, document)
        assert read_json(spark, path) == document
    assert not list(tmp_path.rglob("*draft*"))


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_own_folders", {})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    assert str(checkpoint_dir) in scratch.materialize(spark.range(3)).inputFiles()[0]
    scratch.release_scratch(spark)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=re.escape("spark.checkpoint.dir")):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_upserts_are_idempotent_and_survive_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_REVISIONS", 3)
    table = KeyedTable(spark, out, ROW_SCHEMA, ["id"])
    expected = {}
    assert table.revision is None and collect_sorted_tuples(table.read()) == []
    for revision in range(5):
        changes = {revision: 1, revision // 2 + 10: revision}
        table.upsert(create_dataframe(spark, changes.items(), ROW_SCHEMA), revision)
        table.upsert(create_dataframe(spark, [(99, 99)], ROW_SCHEMA), revision)
        expected |= changes
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert read_json(spark, f"{out}/_revisions.json") == [3, 4]


def test_failed_upsert_leaves_table_unchanged(spark, out):
    table = KeyedTable(spark, out, ROW_SCHEMA, ["id"], merge=[F.sum("n").alias("n")])
    table.upsert(create_dataframe(spark, [(1, 1)], ROW_SCHEMA), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).selectExpr("id", "if(id = 3, raise_error('stopped'), 7L) n"),
            1,
        )
    assert collect_sorted_tuples(table.read()) == [(1, 1)]
    table.upsert(create_dataframe(spark, [(1, 2), (1, 3), (2, 4)], ROW_SCHEMA), 1)
    assert collect_sorted_tuples(table.read()) == [(1, 6), (2, 4)]


def test_upsert_overwrites_value_with_null(spark, out):
    table = KeyedTable(spark, out, ROW_SCHEMA, ["id"])
    for revision, value in enumerate([1, None]):
        table.upsert(create_dataframe(spark, [(1, value)], ROW_SCHEMA), revision)
    assert collect_sorted_tuples(table.read()) == [(1, None)]


def test_compaction_preserves_sums_and_skips_large_revision(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_REVISIONS", 4)
    table = KeyedTable(spark, out, ROW_SCHEMA, ["id"], merge=[F.sum("n").alias("n")])
    table.upsert(spark.range(20_000).selectExpr("id", "id as n"), 0)
    for revision in range(1, 8):
        table.upsert(create_dataframe(spark, [(5, 10)], ROW_SCHEMA), revision)
    assert read_json(spark, f"{out}/_revisions.json") == [0, 7]
    assert collect_sorted_tuples(
        table.read(create_dataframe(spark, [(5,), (5,), (6,)], "id long"))
    ) == [(5, 75), (6, 6)]


def test_merge_interaction_counts_is_idempotent(spark, odd, out):
    first_run = collect_sorted_tuples(merge_interaction_counts(spark, odd, out))
    assert {row[4] for row in first_run} == {"inserted", "updated", "unchanged"}
    second_run = collect_sorted_tuples(merge_interaction_counts(spark, odd, out))
    assert second_run == [
        (user, product, n, n, "unchanged") for user, product, _, n, _ in first_run
    ]


def test_incremental_counts_match_full_recompute_after_each_batch(spark, tmp_path, out):
    def merge_batch(name, orders, lines):
        timestamp = partial(datetime, 2025, 1, tzinfo=UTC)
        tables = {
            "shop_orders": [
                (order, user, 1, 0, 0, 0.0, timestamp(day))
                for order, user, day in orders
            ],
            "prior_lines": [
                (order, product, 1, 0, timestamp(day)) for order, product, day in lines
            ],
            "last_lines": [],
        }
        for table, rows in tables.items():
            write_rows(f"{tmp_path}/{table}.parquet/{name}.parquet", table, rows)
        merged = collect_sorted_tuples(
            merge_interaction_counts(spark, str(tmp_path), out)
        )
        expected = sql(
            tmp_path, "SELECT user_id, product_id, count(*) FROM purchases GROUP BY ALL"
        )
        assert [
            (user, product, n) for user, product, _, n, _ in merged
        ] == collect_sorted_tuples(expected)
        return [row[4] for row in merged]

    early_line, early_order = (2, 50, 12), (3, 7, 10)
    assert merge_batch("a", [(1, 5, 1), early_order], [(1, 40, 1), early_line]) == [
        "unchanged"
    ]
    assert merge_batch("b", [(2, 6, 11)], [(3, 60, 2)]) == [
        "unchanged",
        "inserted",
        "inserted",
    ]
    assert merge_batch("c", [(4, 5, 11)], [(4, 40, 12), early_line])[:2] == [
        "updated",
        "updated",
    ]
    assert merge_batch("d", [], []) == ["unchanged"] * 3
    rewrite_statuses = merge_batch(
        "b", [(2, 6, 11), (9, 9, 1)], [(3, 60, 2), (9, 40, 1)]
    )
    assert rewrite_statuses == [*["unchanged"] * 3, "inserted"]


def test_compacted_revisions_are_deleted(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_REVISIONS", 4)
    table = KeyedTable(spark, out, ROW_SCHEMA, ["id"], merge=[F.sum("n").alias("n")])
    for revision in range(40):
        table.upsert(create_dataframe(spark, [(revision % 2, 1)], ROW_SCHEMA), revision)
        assert sum(path.is_dir() for path in Path(out).iterdir()) <= 6
    assert collect_sorted_tuples(table.read()) == [(0, 20), (1, 20)]


def test_written_revision_missing_from_manifest_is_recovered(spark, out):
    first_writer, second_writer = (
        KeyedTable(spark, out, ROW_SCHEMA, ["id"]) for _ in range(2)
    )
    assert first_writer.upsert(create_dataframe(spark, [(1, 1)], ROW_SCHEMA), 0)
    write_json(spark, f"{out}/_revisions.json", [])
    assert not second_writer.upsert(create_dataframe(spark, [(2, 2)], ROW_SCHEMA), 0)
    assert collect_sorted_tuples(second_writer.read()) == [(1, 1)] and not list(
        Path(out).glob("draft*")
    )


def test_merge_fails_on_rows_without_loaded_at(spark, shop):
    with pytest.raises(MissingColumnError, match="3 rows have no loaded_at"):
        merge_interaction_counts(spark, shop)
