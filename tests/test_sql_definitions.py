"""Test that each job with an SQL definition matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from cartlight.cli import discover_jobs
from tests.support import assert_records_equal, sql

SQL_DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in (files("cartlight.plans") / "sql").iterdir()
}


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_job_matches_sql_definition(spark, folder, name):
    assert_records_equal(
        discover_jobs()[name](spark, folder), sql(folder, SQL_DEFINITIONS[name])
    )
