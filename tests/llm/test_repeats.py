import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartlight.llm.jobs import report_repeated_passages
from cartlight.llm.repeats import mark_repeats, remove_repeats
from cartlight.llm.suffix_sort import sort_suffixes
from tests.llm.texts import documents, generate_text, read_rows
from tests.support import assert_records_equal, records, collect_sorted_tuples


def remove_repeats_brute_force(texts, length):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = True
        runs = [
            list(group)
            for is_repeat, group in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_brute_force(spark, texts, length, **options):
    marked = mark_repeats(documents(spark, list(enumerate(texts))), length, **options)
    actual = [
        ([(span["start"], span["stop"]) for span in row["repeats"]], row["kept"])
        for row in sorted(records(marked), key=lambda row: row["doc_id"])
    ]
    assert actual == list(remove_repeats_brute_force(texts, length))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\0" * 17]), min_size=1),
    st.integers(1, 90),
)
def test_suffixes_are_sorted_to_requested_depth(parts, depth):
    data = b"".join(parts)
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    windows = [
        data[start : start + depth]
        for start in suffix_array
        if start + depth <= len(data)
    ]
    assert sorted(suffix_array) == list(range(len(data))) and windows == sorted(windows)


def test_suffix_sort_refines_across_multiple_batches():
    data = (generate_text(1, 6_000) * 3 + generate_text(2, 500)).encode()
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), 200).tolist()
    windows = [data[start : start + 200] for start in suffix_array]
    assert windows == sorted(windows)


def test_report_matches_brute_force(spark, corpus):
    rows = read_rows(corpus)
    reference_results = remove_repeats_brute_force([row["text"] for row in rows], 200)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_removed": sum(stop - start for start, stop in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for row, (spans, kept_bytes) in zip(rows, reference_results, strict=True)
    ]
    assert_records_equal(report_repeated_passages(spark, corpus), expected)


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    first, second, third = (generate_text(seed, 80)[:200] for seed in range(3))
    texts = [
        f"1{first}2",
        f"3{first}4",
        f"5{second[:199]}6",
        f"7{second[:199]}8",
        third[:100],
        third[100:],
        third,
        "z" * 200,
        "y" * 201,
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_splitting_oversized_buckets_preserves_matches(spark):
    line = generate_text("line", 20)
    passage = generate_text("passage", 60)
    texts = [
        f"{generate_text(n, 40)} {(line, passage)[n % 2]} {generate_text(-n - 1, 40)}"
        for n in range(150)
    ]
    assert_matches_brute_force(
        spark, [*texts, "ab" * 900, "x" + "ab" * 700], 200, sort_bytes=2_000
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "c"], length)


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    shared_text = generate_text(1, 60)
    rows = [
        (1, f"one é{shared_text}ü left"),
        (2, f"two ĩ{shared_text}ö right"),
        (3, None),
        (4, "own"),
    ]
    docs = documents(spark, rows).withColumns({"key": lit(5), "Repeats": lit("old")})
    assert collect_sorted_tuples(
        remove_repeats(docs).select("doc_id", "text", "key")
    ) == [
        (1, "one  left", 5),
        (2, "two  right", 5),
        (3, None, 5),
        (4, "own", 5),
    ]
