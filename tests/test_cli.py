"""Tests that the CLI maps options to job arguments and settings."""

import pytest

from cartlight import cli
from tests.support import collect_sorted_tuples


def run_cli(spark, *argv):
    return cli.run_job(spark, cli.build_parser().parse_args(map(str, argv)))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_split_job_reads_preprocess_output(spark, shop, out, tmp_path):
    pairs = run_cli(
        spark, "preprocess", "--data-dir", shop, "--out-dir", out, "--negatives", 2
    )
    assert pairs.count() == 18
    (tmp_path / "options").write_text("--fraction=1\n--test-fraction=0.34\n")
    save_path = tmp_path / "saved"
    run_cli(
        spark,
        "split_saved_pairs",
        "--data-dir",
        out,
        f"@{tmp_path}/options",
        "--save",
        save_path,
    )
    split_counts = spark.read.parquet(str(save_path)).groupBy("split").count()
    assert collect_sorted_tuples(split_counts) == [
        ("test", 6),
        ("train", 11),
        ("val", 1),
    ]
