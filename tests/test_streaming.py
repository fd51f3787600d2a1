"""Test that streaming jobs match batch results across restarts and a crash before commit."""

import os
import random
from importlib.resources import files

import pytest
from pyspark.errors import StreamingQueryException

from cartlight.streaming import jobs, orders, upkeep
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_records_equal, sql, collect_sorted_tuples, write_rows
from tests.test_scoring import expected_responses


def read_sql_definition(name):
    return (files("cartlight.plans") / f"sql/{name}.sql").read_text()


@pytest.fixture
def run_with_stops(spark, tmp_path, out, monkeypatch):
    """Return a runner that feeds randomly ordered rows to a streaming job in three batches.

    The second batch is applied, but the query crashes before committing it to the checkpoint.
    """
    tables = make_edge_case_tables()
    original_start = upkeep.start
    crashed_batches = []
    for rows in tables.values():
        random.Random(3).shuffle(rows)

    def start_with_crash(stream, apply_batch, *args):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batches:
                crashed_batches.append(batch_id)
                raise InterruptedError

        return original_start(stream, apply_and_crash, *args)

    monkeypatch.setattr(upkeep, "start", start_with_crash)

    def run(job, streaming_tables, static_tables=(), **options):
        def run_batch(part):
            for name in streaming_tables:
                write_rows(
                    f"{tmp_path}/{name}.parquet/{part}.parquet",
                    name,
                    tables[name][part::3],
                )
            return job(spark, str(tmp_path), out, **options)

        for name in static_tables:
            write_rows(f"{tmp_path}/{name}.parquet", name, tables[name])
        assert not run_batch(0).isEmpty()
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_batch(1)
        return run_batch(2)

    return run


def test_product_popularity(run_with_stops, odd):
    expected_sql = """SELECT product_id, count(*) AS purchases, avg(reordered) AS reorder_rate
                  FROM prior_lines WHERE product_id IS NOT NULL GROUP BY 1"""
    assert_records_equal(
        run_with_stops(jobs.stream_product_popularity, ["prior_lines"]),
        sql(odd, expected_sql),
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path, out):
    def run_batch(name, day):
        path = f"{tmp_path}/prior_lines.parquet/{name}.parquet"
        write_rows(path, "prior_lines", [(1, 40, 1, 1)])
        os.utime(path, (day * 86_400,) * 2)
        return collect_sorted_tuples(
            jobs.stream_product_popularity(spark, str(tmp_path), out)
        )

    assert run_batch("recent", day=100) == [(40, 1, 1.0)]
    assert run_batch("delayed", day=50) == [(40, 2, 1.0)]


def test_interaction_counts_buffer_only_unmatched_lines(
    spark, run_with_stops, odd, out
):
    expected_sql = """
        SELECT user_id, product_id, count(*) AS purchases, max(l.loaded_at) AS last_loaded_at
        FROM prior_lines l JOIN shop_orders USING (order_id)
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
    counts_df = run_with_stops(
        jobs.stream_interaction_counts, ["shop_orders", "prior_lines"]
    )
    assert_records_equal(counts_df, sql(odd, expected_sql))
    unmatched_df = (
        spark.read.parquet(f"{out}/waiting").groupBy("order_id").sum("purchases")
    )
    assert [
        order for order, n_lines in collect_sorted_tuples(unmatched_df) if n_lines
    ] == [999]


def test_running_feature_stream_processes_new_files(spark, tmp_path, out):
    write_rows(f"{tmp_path}/shop_orders.parquet/0.parquet", "shop_orders", [])
    write_rows(
        f"{tmp_path}/prior_lines.parquet/0.parquet", "prior_lines", [(1, 40, 2, 1)]
    )
    table_names = "shop_orders", "prior_lines"
    streams = (upkeep.read_stream(spark, str(tmp_path), name) for name in table_names)
    pipeline = orders.maintain_user_features(*streams, out, every="1 second")
    try:
        write_rows(f"{tmp_path}/late.parquet", "shop_orders", [(1, 5, 1, 3, 9)])
        os.rename(
            f"{tmp_path}/late.parquet", f"{tmp_path}/shop_orders.parquet/1.parquet"
        )
        for query in (pipeline.feeder, pipeline.query):
            query.processAllAvailable()
    finally:
        pipeline.stop()
    assert collect_sorted_tuples(pipeline.wait()) == [(5, 1, 1, 1, 1.0, 2.0, 3.0, 9.0)]


def test_requests_are_served_exactly_once(run_with_stops, odd):
    expected = [
        response
        | {"n_results": len(top_k), "product_ids": [product for product, _ in top_k]}
        for response, top_k in expected_responses(odd)
    ]
    responses_df = run_with_stops(
        jobs.stream_serve_requests, ["rec_requests"], model_dir=odd
    )
    assert_records_equal(responses_df, expected)


def test_request_outcomes_use_utc_hours(run_with_stops, odd, configured):
    expected_sql = """
        SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour_start,
            CASE WHEN user_id IS NULL OR k < 1 OR k > 50 THEN 'invalid'
                WHEN embedding IS NULL THEN 'unknown_user' ELSE 'ok' END AS status,
            count(DISTINCT request_id) AS n_requests
        FROM rec_requests LEFT JOIN user_vectors USING (user_id) GROUP BY ALL"""
    with configured({"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        outcomes_df = run_with_stops(
            jobs.stream_request_outcomes, ["rec_requests"], model_dir=odd
        )
    assert_records_equal(outcomes_df, sql(odd, expected_sql))
