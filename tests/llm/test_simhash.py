import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from cartlight.llm.jobs import group_near_duplicates
from cartlight.llm.simhash import drop_near_duplicates, hamming_components
from tests.llm.texts import documents, generate_text, read_rows
from tests.support import assert_records_equal, create_dataframe, collect_sorted_tuples


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return a component label for each fingerprint using all-pairs Hamming distances."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while True:
        new_labels = np.where(adjacency, labels, len(values)).min(
            axis=1, initial=len(values)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def test_groups_match_brute_force(spark, corpus):
    rows = read_rows(corpus)
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    labels = reference_connected_components(fingerprints, 4)
    ids = np.array([row["doc_id"] for row in rows], object)
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": min(set(ids[labels == label]) - {None}, default=None),
        }
        for doc_id, fingerprint, label in zip(ids, fingerprints, labels, strict=True)
    ]
    assert_records_equal(group_near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize(
    "distance, page_leaves", [(4, 1 << 15), (4, 37), (1, 100), (15, 64)]
)
def test_chains_and_dense_clusters_are_found_across_pages(spark, distance, page_leaves):
    rng = random.Random(distance)

    def flip_random_bits(value, count, top_bits=64):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64 - top_bits, 64), count)
        )

    chain, centre = [0], rng.getrandbits(64)
    for step in range(200):
        chain.append(flip_random_bits(chain[-1], distance + (step % 70 == 69)))
    cluster = [
        flip_random_bits(centre, rng.randrange(7), top_bits=30) for _ in range(600)
    ]
    noise = [rng.getrandbits(64) for _ in range(700)]
    unsigned = np.array([*chain, *cluster, *noise, 2**64 - 1], np.uint64)
    values = np.unique(unsigned.view(np.int64))
    roots = values[reference_connected_components(values.view(np.uint64), distance)]
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in values.tolist()], "fingerprint bigint"
    )
    expected = [
        pair for pair in zip(values.tolist(), roots.tolist()) if pair[0] != pair[1]
    ]
    assert (
        collect_sorted_tuples(
            hamming_components(fingerprints_df, distance, page_leaves)
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 2_000)
    other_text = generate_text(2, 300)
    null_id_text = generate_text(3, 300)
    duplicates = [(doc_id, text) for doc_id in range(10, 300)]
    rows = [
        (5, text.upper() + " more"),
        (None, text),
        *duplicates,
        (6, other_text),
        (6, other_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (8, None), (7, " ")]
    docs = documents(spark, rows).withColumns(
        {"fingerprint": lit("mine"), "rank": lit(1)}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "fingerprint")) == [
        (n, "mine") for n in (5, 6, 7, None)
    ]
