import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from cartlight.llm.grams import hash_ngrams
from cartlight.llm.syncmers import (
    Syncmers,
    compare_fingerprints,
    compare_versions,
    with_fingerprint,
)
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tests.support import assert_records_equal, records, collect_sorted_tuples

SCHEME = Syncmers()


@given(st.text("abé ", max_size=120), st.integers(1, 10), st.integers(1, 12))
def test_anchors_are_kmers_with_minimum_smer_at_either_end(text, s, extra_length):
    data = np.frombuffer(text.encode(), np.uint8)
    k = s + extra_length
    expected = []
    for start in range(len(data) - k + 1):
        smer_hashes = hash_ngrams(data[start : start + k], s)
        if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
            expected.append(start)
    assert Syncmers(k, s).anchors(data.tobytes())[0].tolist() == expected


def test_anchors_are_context_independent_with_bounded_gaps():
    passage = generate_text(1, 30_000).encode()
    prefix = generate_text(2, 777).encode()
    positions, hashes = SCHEME.anchors(passage)
    shifted_positions, shifted_hashes = SCHEME.anchors(prefix + passage)
    in_passage = shifted_positions >= len(prefix)
    assert (shifted_positions[in_passage] - len(prefix) == positions).all() and (
        shifted_hashes[in_passage] == hashes
    ).all()
    assert np.diff(positions).max() <= SCHEME.k - SCHEME.s


def test_moved_passages_are_located():
    first = generate_text(1, 200)[:800]
    second = generate_text(2, 200)[:600]
    texts = f"{first}{'#' * 50}{second}", f"{second}{generate_text(3, 99)[:100]}{first}"
    similarity, matches = SCHEME.match(
        *(SCHEME.fingerprint(text.encode()) for text in texts)
    )
    assert 0.5 < similarity < 1
    assert [other_start - start for start, other_start, _ in matches] == [700, -850]
    for (start, other_start, length), passage_length in zip(
        matches, (800, 600), strict=True
    ):
        assert (
            texts[0][start : start + length]
            == texts[1][other_start : other_start + length]
        )
        assert length >= passage_length - 2 * (SCHEME.k - SCHEME.s)


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 3_000)
    edit_length = len(text) // 3
    versions = {
        "same": text,
        "edited": text[:-edit_length] + other_text[:edit_length],
        "other": other_text,
        "none": None,
    }
    docs = documents(spark, [(1, text)])
    docs = docs.withColumns(
        {name: lit(version).cast("string") for name, version in versions.items()}
    )
    (row,) = records(compare_versions(docs, list(versions)))
    similarities = [row[f"{name}_likeness"] for name in versions]
    assert similarities == [1.0, pytest.approx(0.5, abs=0.03), 0.0, 0.0]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_every_row_gets_a_fingerprint_that_matches_itself(spark, rows):
    fingerprints_df = with_fingerprint(
        documents(spark, rows).withColumn("fingerprint", lit(1))
    )
    expected = [
        {"doc_id": doc_id, "fingerprint": SCHEME.fingerprint((text or "").encode())}
        for doc_id, text in rows
    ]
    assert_records_equal(fingerprints_df.drop("text"), expected)
    pairs_df = fingerprints_df.withColumn(
        "other", when(col("doc_id") > 0, col("fingerprint"))
    )
    similarity_df = compare_fingerprints(pairs_df, "fingerprint", "other")
    for doc_id, similarity in collect_sorted_tuples(
        similarity_df.select("doc_id", "likeness")
    ):
        assert similarity == (1.0 if (doc_id or 0) > 0 else None)
