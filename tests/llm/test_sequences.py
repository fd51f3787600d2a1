"""Test tokenisation, sequence packing and shuffled training shards."""

import os
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cartlight.llm import training_order
from cartlight.llm.corpus import get_tokenizer_path
from cartlight.llm.jobs import pack_documents, packing_vocabulary, write_training_shards
from cartlight.llm.packing import (
    PackingSettings,
    find_optimal_splits,
    pack,
    build_padded_sequences,
)
from cartlight.llm.tokens import tokenise
from cartlight.llm.training_order import permute, read_sequences, write_shards
from cartlight.llm.word_cache import WordCache
from tests.llm.texts import documents, make_edge_case_rows, read_rows
from tests.support import create_dataframe, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return packing_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    bpe_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cache(vocabulary):
    return WordCache(vocabulary.word_encoder())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aresZ\0 '\n\t\x1c\x85  　.,1éà日", max_size=30), max_size=4))
def test_word_cache_matches_reference_tokenizer(cache, plain_ids, texts):
    packed = cache.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    assert [np.frombuffer(buffer, "<u2").tolist() for buffer in packed] == list(
        map(plain_ids, texts)
    )


@pytest.mark.parametrize(
    "unit, times", [(" ", 1_100_000), ("\n", 70_001), ("日本　'", 9_000)]
)
def test_word_cache_encodes_very_long_words(cache, plain_ids, unit, times):
    text = f"a{unit * times}s"
    (packed,) = cache.encode(pa.array([text.encode()])).to_pylist()
    assert np.frombuffer(packed, "<u2").tolist() == plain_ids(text)


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_optimal_splits_have_minimum_cost(boundaries):
    positions = list(accumulate((gap for gap, _ in boundaries), initial=0))
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in boundaries)], strict=True)
    )

    def compute_cost(splits):
        return sum(
            8 - (b - a) + penalties[b] if b - a <= 8 else np.inf
            for a, b in pairwise(splits)
        )

    candidates = (
        subset
        for n in range(len(positions))
        for subset in combinations(positions[1:-1], n)
    )
    splits = find_optimal_splits(positions, list(penalties.values()), 8).tolist()
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in candidates
    )


def test_every_token_is_packed_once_and_in_order(spark, corpus, plain_ids):
    chunks = records(pack_documents(spark, corpus).orderBy("sequence_id", "offset"))
    lengths = []
    for _, group in groupby(chunks, lambda chunk: chunk["sequence_id"]):
        offsets, sizes = zip(
            *((chunk["offset"], chunk["length"]) for chunk in group), strict=True
        )
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
        lengths.append(sum(sizes))
    assert all(0 < length <= 2_048 for length in lengths)
    assert sum(lengths) >= 0.98 * 2_048 * (len(lengths) - 1)

    pending_docs = [
        (row["doc_id"], [*plain_ids(row["text"]), 1]) for row in read_rows(corpus)
    ]
    ids, n_consumed = [], 0
    for chunk in chunks:
        if n_consumed == len(ids):
            pending_keys = [(doc_id, len(tokens)) for doc_id, tokens in pending_docs]
            ids = pending_docs.pop(
                pending_keys.index((chunk["doc_id"], chunk["doc_tokens"]))
            )[1]
            n_consumed = 0
        assert chunk["start"] == n_consumed
        n_consumed += chunk["length"]
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(ids[chunk["start"] : n_consumed], "<u4")
        )
    assert not pending_docs and n_consumed == len(ids)
    non_null_doc_ids = [
        chunk["doc_id"] for chunk in chunks if chunk["doc_id"] is not None
    ]
    assert non_null_doc_ids == sorted(non_null_doc_ids)


def test_splits_at_sentence_boundaries_regardless_of_partitioning(
    spark, vocabulary, tokenizer, configured
):
    rows = [
        (n, " ".join(["One short sentence here."] * (3 + n % 40))) for n in range(60)
    ]
    packing_settings = PackingSettings(sequence_length=64, segment_sequences=8)
    chunks = pack(tokenise(documents(spark, rows), vocabulary), packing_settings)
    decode = tokenizer.decode
    non_final_chunks = records(chunks.filter("start + length < doc_tokens"))
    assert {
        decode(np.frombuffer(chunk["ids"], "<u4")[-1:].tolist())
        for chunk in non_final_chunks
    } == {"."}
    with configured({"spark.sql.shuffle.partitions": "7"}):
        docs = documents(spark, rows[::-1], 5).withColumns(
            {"ids": lit(1), "_range": lit(2)}
        )
        assert collect_sorted_tuples(
            pack(tokenise(docs, vocabulary), packing_settings)
        ) == collect_sorted_tuples(chunks)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def pack_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, pack_ids(7)),
        (0, 0, 2, pack_ids(5, 6)),
        (3, 0, 2, pack_ids(8, 9)),
    ]
    chunks = create_dataframe(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [(0, 3, pack_ids(5, 6, 7, 1, 1)), (3, 2, pack_ids(8, 9))]
    assert (
        collect_sorted_tuples(build_padded_sequences(chunks, 5, pad_id=1)) == expected
    )


@given(st.integers(1, 3_000), st.text(max_size=5))
def test_permutation_is_bijective(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutation_is_uncorrelated_and_depends_on_key():
    indices = np.arange(50_000)
    first, second = (permute(indices, len(indices), key) for key in ("a", "b"))
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.02
    )
    assert len(set(permute(indices, 2**45 + 1, "a"))) == len(indices)


def test_shards_contain_every_document(spark, corpus, plain_ids, out):
    index = records(write_training_shards(spark, corpus, out).orderBy("slot"))
    sequences = list(read_sequences(out))
    assert [row["slot"] for row in index] == list(range(len(sequences)))
    stream = []
    for row in sorted(index, key=lambda row: row["sequence_id"]):
        ids = sequences[row["slot"]][: row["n_tokens"]]
        assert zlib.crc32(ids) == row["ids_crc32"]
        stream += ids.tolist()
    eos_positions = [-1, *(i for i, token in enumerate(stream) if token == 50_256)]
    actual = Counter(
        tuple(stream[start + 1 : stop]) for start, stop in pairwise(eos_positions)
    )
    assert actual == Counter(tuple(plain_ids(row["text"])) for row in read_rows(corpus))


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(
    spark, vocabulary, out
):
    stream = tokenise(documents(spark, make_edge_case_rows()), vocabulary)
    index = records(
        write_shards(stream, out, "k", sequence_length=100, shard_sequences=90)
    )
    files = sorted(Path(out).glob("shard-*.bin"))
    assert len(files) > 8 and {file.stat().st_size for file in files[:-1]} == {
        90 * 100 * 2
    }
    for row in index:
        sequence_bytes = files[row["shard"]].read_bytes()[row["byte_offset"] :][
            : 2 * row["n_tokens"]
        ]
        assert zlib.crc32(sequence_bytes) == row["ids_crc32"]
    slots = permute(np.array([row["sequence_id"] for row in index]), len(index), "k")
    assert slots.tolist() == [row["slot"] for row in index]

    all_sequences = [sequence.tolist() for sequence in read_sequences(out)]
    for slot in (1, 89, 90, len(index) - 1, len(index), len(index) + 5):
        assert [
            sequence.tolist() for sequence in read_sequences(out, slot)
        ] == all_sequences[slot:]
    with pytest.raises(FileExistsError):
        write_shards(stream, out, "another key")


def test_task_retry_after_writer_crash_produces_identical_shards(
    spark, vocabulary, out, monkeypatch
):
    stream = tokenise(documents(spark, make_edge_case_rows()[:-1]), vocabulary)
    expected = collect_sorted_tuples(
        write_shards(stream, f"{out}/calm", "k", sequence_length=50)
    )
    write_sequences = training_order._write_sequences

    def crash_on_first_attempt(sink, chunks, layout):
        for entry in write_sequences(sink, chunks, layout):
            if sink.tell() and TaskContext.get().attemptNumber() == 0:
                sink.flush()
                os._exit(1)
            yield entry

    monkeypatch.setattr(training_order, "_write_sequences", crash_on_first_attempt)
    assert (
        collect_sorted_tuples(
            write_shards(stream, f"{out}/retried", "k", sequence_length=50)
        )
        == expected
    )
    baseline_files, retried_files = (
        sorted(Path(out, name).glob("shard-*")) for name in ("calm", "retried")
    )
    assert [file.read_bytes() for file in retried_files] == [
        file.read_bytes() for file in baseline_files
    ]
    assert list(Path(out, "retried").glob(".draft-*"))


def test_slot_assignment_does_not_send_tokens_to_python(spark, vocabulary, capsys):
    stream = tokenise(
        documents(spark, [(n, "a word " * n) for n in range(30)]), vocabulary
    )
    layout = training_order.ShardLayout(-(-stream.n_tokens // 10), 10, 7, "<u2", 1, "k")
    chunks = training_order._assign_pieces_to_slots(stream, layout, range(2, 4))
    chunks.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    [arrow_node] = [line for line in plan_lines if "Arrow" in line]
    assert "ids#" not in arrow_node
    assert collect_sorted_tuples(chunks.select("slot").distinct()) == [
        (slot,) for slot in range(14, 28)
    ]
