"""Helpers for processing a DataFrame's text in Python, in batches of bounded size."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartlight.session import set_defaults

# Bytes of one text processed at a time, sized so that the derived arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 16
SLICE_ROWS = 256

_WHITE_SPACE = re.compile(rb"\s")


def with_fields(
    df: DataFrame, schema: str, row_fn: Callable[..., tuple], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``row_fn`` to each row's ``inputs``."""
    set_defaults(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), SLICE_ROWS):
            values = (column.slice(start, SLICE_ROWS).to_pylist() for column in columns)
            results.append(pa.array(map(row_fn, *values), arrow_type))
        return pa.concat_arrays(results)

    # Marked nondeterministic only so the optimizer does not rerun it for a filter on the result.
    udf = arrow_udf(process_batch, struct_type).asNondeterministic()
    temp_col = temp_column_name()
    output_cols = {name: col(temp_col)[name] for name in struct_type.names}
    return df.withColumn(temp_col, udf(*inputs)).withColumns(output_cols).drop(temp_col)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that caches the result of ``factory`` across tasks on the same worker.

    Spark reuses its Python workers, and each keeps a broadcast value while its tasks refer to it.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield the text in chunks of about ``BLOCK_BYTES``, splitting only before whitespace."""
    start = 0
    while start < len(text):
        match = _WHITE_SPACE.search(text, start + BLOCK_BYTES)
        stop = match.start() if match else len(text)
        yield text[start:stop]
        start = stop


def iter_overlapping_blocks(
    text: bytes, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, bytes) blocks so that exactly one contains each window of ``width`` bytes."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - width + 1, BLOCK_BYTES):
        yield start, data[start : start + BLOCK_BYTES + width - 1]


def flatten(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column without nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting ``data`` at ``offsets``, which are counted in elements."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split the values delimited by ``offsets`` into index ranges of about ``size`` elements."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])
