import pytest

from tests.llm.texts import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    rows = [
        (*row, ("en", None, "de")[i % 3]) for i, row in enumerate(make_edge_case_rows())
    ]
    labels = [
        (7, 1, 0),
        (7, 1, 0),
        (8, None, 1),
        (-3, 0, None),
        (None, 0, 1),
        (1, 1, 1),
        (9, 0, 0),
    ]
    embeddings = [
        (0, [1.0, 0.5]),
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
        (5, [0.25, -0.001]),
        (6, [0.25, -0.001]),
        (50, [0.0, 0.0]),
        (100, None),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), rows, labels, embeddings)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["medium", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
