"""Test the query plans and command-line interface of the text jobs."""

import re
from collections import Counter

import pytest

from cartlight import cli
from cartlight.llm import jobs
from cartlight.llm.syncmers import Syncmers
from tests.llm.texts import read_rows
from tests.support import assert_records_equal
from tests.test_scale import get_query_plan


@pytest.mark.parametrize(
    "job", [jobs.score_quality, jobs.fingerprint_documents, jobs.round_trip_byte_pairs]
)
def test_per_document_jobs_run_in_one_pass_without_shuffle(
    spark, odd_corpus, capsys, job
):
    plan = get_query_plan(job(spark, odd_corpus), capsys)
    node_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (
        node_counts["Scan"],
        node_counts["ArrowEvalPython"],
        node_counts["Exchange"],
    ) == (1, 1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_text_job_runs_from_cli(spark, odd_corpus):
    arguments = ["fingerprint_documents", "--data-dir", odd_corpus, "--k", "12"]
    result = cli.run_job(spark, cli.build_parser([jobs]).parse_args(arguments))
    texts = [(row["text"] or "").encode() for row in read_rows(odd_corpus)]
    expected = [{"fingerprint": Syncmers(k=12).fingerprint(text)} for text in texts]
    assert_records_equal(result.drop("doc_id"), expected)
