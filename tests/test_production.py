"""Tests for serving production model versions, metric-based promotion and version history."""

import json
from pathlib import Path

import pytest
from cartlight.plans import versions
from tests.brute_force import ReferenceModel
from tests.odd_tables import make_edge_case_tables
from tests.support import records, sql, collect_sorted_tuples, write_tables

STORED_MODELS_FROM_CLAUSE = "FROM model_versions JOIN stored_models USING (run_id)"


@pytest.fixture(scope="module")
def kept(tmp_path_factory):
    """Write model registry tables and return their directory.

    Model 'a' has two identical stored versions and a worse one in production.
    Models 'b' and 'c' cannot be served.
    """
    tables = make_edge_case_tables()
    stages = [("a", 1, "Archived"), ("a", 2, "None"), ("a", 3, "Production")]
    stages += [("a", 10, "production"), ("b", 1, "Production"), ("b", 2, "Production")]
    stages += [("c", 1, "Staging")]
    users = tables["user_vectors"]
    items = tables["item_vectors"]
    vectors_by_model = {
        0: (users, items),
        1: (users, items),
        2: (users[:2], items[:3]),
        4: (users, items[9:]),
    }
    tables["model_versions"] = [(f"run-{n}", *row) for n, row in enumerate(stages)]
    networks = {0: "serving", 1: "serving", 2: "smooth", 4: "smooth", 99: "smooth"}
    tables["stored_models"] = [
        (n, f"run-{n}", network) for n, network in networks.items()
    ]
    for side_idx, side in enumerate(("user", "item")):
        rows = [
            (key, n, vector)
            for n, vectors in vectors_by_model.items()
            for key, vector in vectors[side_idx]
        ]
        tables[f"stored_{side}_vectors"] = rows
    return write_tables(tmp_path_factory.mktemp("kept"), tables)


@pytest.fixture(params=["small", "kept"])
def folder(request):
    return request.getfixturevalue(request.param)


def stored_model(folder, model_id):
    model = ReferenceModel(folder)
    model.users, model.items = (
        {
            key: vector
            for key, row_model_id, vector in collect_sorted_tuples(
                sql(folder, f"FROM {table}")
            )
            if row_model_id == model_id
        }
        for table in ("stored_user_vectors", "stored_item_vectors")
    )
    return model


def test_history_filtered_by_model_and_stage_preserves_positions(spark, kept):
    assert collect_sorted_tuples(
        versions.model_version_history(spark, kept, "a", "Production")
    ) == [("a", 3, "run-2", "Production", 3, False, True, 3)]
