"""Order-preserving packing of documents into training sequences using dynamic programming.

A sequence ends at a document boundary or, with a penalty, at a sentence boundary. Split points
minimise total padding plus penalties. The best predecessor of a split is a sliding-window minimum,
which a monotonic queue finds in amortised constant time, so runtime is linear in sentence count.

The stream is partitioned at document boundaries into segments of about a thousand sequences. Each
segment is solved exactly by one task, at the cost of at most one partially filled sequence.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from cartlight.llm.batches import flatten, to_binary
from cartlight.llm.tokens import TokenStream, Vocabulary
from cartlight.operators.sharding import MAX_TASKS

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]”’»]*$""")
_HARD_BOUNDARY_PATTERN = re.compile(r"[\n。！？]$")


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    Long sentences may also be split every ``longest_sentence`` tokens at a cost of
    ``mid_sentence_penalty``, so that unpunctuated text still fits with little padding.
    """

    sequence_length: int = 2_048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    longest_sentence: int = 64
    segment_sequences: int = 1_024


def pack(
    stream: TokenStream, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents and return one row per piece (the slice of a document within one sequence).

    ``start`` is the piece's token offset in its document and ``offset`` is its offset in the
    sequence. ``ids`` holds ``length`` token ids as little-endian uint32. ``sequence_id`` is the
    stream position of the sequence's first token, so sorting by it restores the original order.
    Every token is in exactly one piece, and the result does not depend on the partitioning.
    """
    id_type = stream.vocabulary.id_type
    boundary_flags = _SentenceBoundaryFlags.of(stream.vocabulary)

    def pack_segment(documents: pa.Table) -> pa.Table:
        documents = documents.sort_by("position")
        data, byte_offsets = flatten(documents["ids"])
        ids = data.view(id_type)
        doc_bounds = byte_offsets // id_type.itemsize
        positions, penalties = _find_candidate_splits(
            doc_bounds, boundary_flags.ends(ids), settings
        )
        splits = find_optimal_splits(
            positions.tolist(), penalties.tolist(), settings.sequence_length
        )
        bounds = np.union1d(splits, doc_bounds)
        starts = bounds[:-1]
        doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
        sequence_start = splits[np.searchsorted(splits, starts, "right") - 1]
        return pa.table(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "start": starts - doc_bounds[doc_indices],
                "length": np.diff(bounds),
                "doc_tokens": documents["doc_tokens"].take(doc_indices),
                "sequence_id": documents["position"][0].as_py() + sequence_start,
                "offset": starts - sequence_start,
                "ids": to_binary(ids.astype("<u4"), bounds),
            }
        )

    segment_tokens = settings.segment_sequences * settings.sequence_length
    segment = expr(f"int(position div {segment_tokens})")
    return (
        stream.documents.withColumn("segment", segment)
        .repartitionById(
            min(stream.n_tokens // segment_tokens + 1, MAX_TASKS), "segment"
        )
        .groupBy("segment")
        .applyInArrow(pack_segment, PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate pieces from ``pack`` into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    ``ids`` keeps the same binary encoding. Each sequence is padded to ``sequence_length`` unless
    its length is already a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad("ids", (4 * length).cast("int"), lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn("ids", padded)


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> np.ndarray:
    """Select the splits from ascending ``positions`` that minimise padding plus penalties.

    The first and last positions are always included. Reaching position j from position i costs
    ``cost[i] + window - (positions[j] - positions[i]) + penalties[j]``, so the best predecessor
    minimises ``cost[i] + positions[i]`` within ``window`` of j. The monotonic queue holds the
    remaining candidates in ascending order of that sum.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        window_min, _, predecessors[index] = queue[0]
        cost_plus_position = window_min + window + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return np.array([positions[index] for index in reversed(path)])


@dataclass(frozen=True)
class _SentenceBoundaryFlags:
    """Sentence boundary lookup tables, indexed by token id.

    ``closes`` flags tokens that end a sentence when followed by whitespace, ``stops`` flags tokens
    that always end one, and ``opens`` flags tokens that start with whitespace.
    """

    closes: np.ndarray
    stops: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _SentenceBoundaryFlags:
        texts = [""] * (max(vocabulary.end_id, *vocabulary.ids.values()) + 1)
        for token, token_id in vocabulary.ids.items():
            texts[token_id] = token.decode(errors="replace")
        predicates = (
            _SENTENCE_END_PATTERN.search,
            _HARD_BOUNDARY_PATTERN.search,
            lambda text: text[:1].isspace(),
        )
        return cls(
            *(
                np.array([bool(predicate(text)) for text in texts])
                for predicate in predicates
            )
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_end = self.closes.take(prev_ids) & self.opens.take(
            next_ids
        ) | self.stops.take(prev_ids)
        return np.flatnonzero(is_end) + 1


def _find_candidate_splits(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split positions, at most one sequence length apart, and their penalties."""
    # Keep the end-of-text token attached to the document's last sentence.
    sentence_ends = sentence_ends[~np.isin(sentence_ends + 1, doc_bounds)]
    bounds = np.union1d(doc_bounds, sentence_ends)
    step = min(settings.longest_sentence, settings.sequence_length)
    n_chunks = np.append(-(-np.diff(bounds) // step), 1)
    chunk_index = np.arange(n_chunks.sum()) - np.repeat(
        np.cumsum(n_chunks) - n_chunks, n_chunks
    )
    positions = np.repeat(bounds, n_chunks) + chunk_index * step
    penalties = np.where(
        chunk_index > 0, settings.mid_sentence_penalty, settings.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties
