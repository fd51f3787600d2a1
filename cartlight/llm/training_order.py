"""Write token sequences to binary shards in shuffled training order.

The token stream is split into fixed-length sequences. A keyed permutation assigns each one a slot
(its position in training order) without a sort or a table of random numbers, and each slot range
becomes one fixed-stride file. A trainer reads the files sequentially and can resume from any slot
with a single seek.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, greatest, inline, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlight.functions.arrow import to_lists
from cartlight.llm.corpus import stage_to_scratch
from cartlight.llm.grams import mix64
from cartlight.llm.tokens import TokenStream
from cartlight.operators.sharding import MAX_TASKS
from cartlight.sources.files import exists, write_json
from cartlight.sources.scratch import release_materialized, write_table
from cartlight.sources.tables import create_small_dataframe

FEISTEL_ROUNDS = 8
# Write shards in several passes so that only a fraction of the tokens is shuffled at a time.
WRITE_PASSES = 4
INDEX_BATCH_ROWS = 4_096

INDEX_SCHEMA = (
    "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, "
    "ids_crc32 bigint, doc_ids array<bigint>, doc_offsets array<bigint>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot, saved as ``manifest.json``."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    pad_id: int
    key: str

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes the smallest power-of-four domain that covers ``size``. Out-of-range
    values are permuted again until in range (cycle walking), fewer than four times on average.
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(permuted[pending], 1 << half_bits)
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) >> (64 - half_bits))
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def write_shards(
    stream: TokenStream,
    folder: str,
    key: str,
    sequence_length: int = 2_048,
    shard_sequences: int = 8_192,
) -> DataFrame:
    """Write the stream to ``folder`` in the order determined by ``key`` and return its index.

    Only the stream's last sequence is padded, using the end token id. The index, also saved as
    ``index``, has one row per sequence: its slot, byte offset in its shard, unpadded token count
    and CRC-32, and the ids and start offsets of its documents. An empty stream produces no shards
    and an empty index.

    Each shard is written to a temporary file and renamed once complete, and task retries are
    idempotent. The manifest is written last; if one already exists, ``FileExistsError`` is raised.
    """
    spark = stream.documents.sparkSession
    vocabulary = stream.vocabulary
    folder = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
    if exists(spark, f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds finished shards")
    n_sequences = -(-stream.n_tokens // sequence_length)
    id_type = vocabulary.id_type.str
    layout = ShardLayout(
        n_sequences, sequence_length, shard_sequences, id_type, vocabulary.end_id, key
    )
    schema = StructType.fromDDL(INDEX_SCHEMA)
    write_partition = partial(_write_partition, folder, layout, to_arrow_schema(schema))
    shards_per_pass = math.ceil(layout.n_shards / WRITE_PASSES) or 1
    n_tasks = min(shards_per_pass, MAX_TASKS)
    # Slots are uniform by construction, so partition by shard instead of sampling range bounds.
    pass_indexes = [
        stage_to_scratch(
            _assign_pieces_to_slots(
                stream, layout, range(start, start + shards_per_pass)
            )
            .repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
            .sortWithinPartitions("slot", "offset")
            .mapInArrow(write_partition, schema)
        )
        for start in range(0, layout.n_shards, shards_per_pass)
    ]
    index = reduce(
        DataFrame.union, pass_indexes, create_small_dataframe(spark, [], schema)
    )
    index = write_table(index, f"{folder}/index")
    release_materialized(*pass_indexes)
    write_json(spark, f"{folder}/manifest.json", asdict(layout))
    return index


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from ``first_slot``. Does not require Spark."""
    fs, root = _open_folder(folder)
    with fs.open_input_stream(f"{root}/manifest.json") as manifest:
        layout = ShardLayout(**json.load(manifest))
    first_shard, skipped = divmod(first_slot, layout.shard_sequences)
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(_shard_path(root, shard)) as source:
            source.seek(
                min(skipped * layout.stride, source.size())
                if shard == first_shard
                else 0
            )
            while sequence := source.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)


def _assign_pieces_to_slots(
    stream: TokenStream, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split documents at sequence boundaries and return the pieces that belong to ``shards``.

    Each piece carries its sequence's slot and shard. Only document positions and lengths are sent
    to Python. The tokens stay in the JVM and are sliced only for the requested shards.
    """
    length = layout.sequence_length
    width = np.dtype(layout.id_type).itemsize

    def find_sequences(positions: pa.Array, doc_tokens: pa.Array) -> pa.Array:
        first_sequence = positions.to_numpy() // length
        counts = (
            (positions.to_numpy() + doc_tokens.to_numpy() - 1) // length
            - first_sequence
            + 1
        )
        bounds = np.r_[0, np.cumsum(counts)]
        sequence_ids = np.repeat(first_sequence - bounds[:-1], counts) + np.arange(
            bounds[-1]
        )
        slots = permute(sequence_ids, layout.n_sequences, layout.key)
        shard = slots // layout.shard_sequences
        selected = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
        entries = pa.record_batch(
            {"sequence_id": sequence_ids[selected], "slot": slots[selected]}
        )
        return to_lists(
            entries.to_struct_array(), np.diff(np.searchsorted(selected, bounds))
        )

    sequences_udf = arrow_udf(
        find_sequences, "array<struct<sequence_id: bigint, slot: bigint>>"
    )
    relative_position = col("position") - col("sequence_id") * length
    offset = greatest(relative_position, lit(0))
    start = greatest(-relative_position, lit(0))
    ids = substr(
        "ids", (start * width + 1).cast("int"), ((length - offset) * width).cast("int")
    )
    return (
        stream.documents.select("*", inline(sequences_udf("position", "doc_tokens")))
        .select(
            "doc_id", "sequence_id", offset.alias("offset"), ids.alias("ids"), "slot"
        )
        .withColumn("shard", expr(f"slot div {layout.shard_sequences}"))
    )


def _write_partition(
    folder: str,
    layout: ShardLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _open_folder(folder)
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for shard, shard_pieces in groupby(pieces, itemgetter("shard")):
        fs.create_dir(root)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
            for entries in batched(
                _write_sequences(sink, shard_pieces, layout), INDEX_BATCH_ROWS
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entries, pa.struct(schema))
                )
        fs.move(temp_path, _shard_path(root, shard))


def _write_sequences(
    sink: pa.NativeFile, pieces: Iterable[dict], layout: ShardLayout
) -> Iterator[tuple]:
    """Concatenate sorted ``pieces`` into sequences, write them and yield an index row for each."""
    width = np.dtype(layout.id_type).itemsize
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()
    for group_key, rows in groupby(pieces, itemgetter("slot", "sequence_id", "shard")):
        parts, doc_ids, offsets = zip(
            *map(itemgetter("ids", "doc_id", "offset"), rows), strict=True
        )
        ids = b"".join(parts)
        yield *group_key, sink.tell(), len(ids) // width, zlib.crc32(
            ids
        ), doc_ids, offsets
        sink.write(ids + padding[len(ids) :])


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    uri = (
        folder.replace("s3a://", "s3://", 1)
        if ":/" in folder
        else os.path.abspath(folder)
    )
    return FileSystem.from_uri(uri)


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:08d}.bin"
