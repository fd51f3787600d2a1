"""Conversions between Arrow list columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(vectors: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Copy a column of equal-length lists into a matrix with one row per list."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist() or [0]
    if len(lengths) > 1 or lengths[0] is None:
        raise ValueError(
            f"embeddings must be present and equally long, found lengths {lengths}"
        )
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(vectors), lengths[0])


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(
        matrix.astype(dtype, copy=False).ravel(), np.full(len(matrix), matrix.shape[1])
    )


def take_rows(table: pa.Table, indices: np.ndarray) -> pa.Table:
    """Select rows by index, avoiding the element-wise copy of ``embedding`` that ``take`` makes."""
    vectors = to_vectors(to_matrix(table["embedding"], np.float32)[indices])
    return (
        table.drop_columns("embedding")
        .take(indices)
        .append_column("embedding", vectors)
    )


def sort_rows(table: pa.Table, *columns: str) -> pa.Table:
    """Sort an embedding table by ``columns``, ascending. An already sorted table is not copied."""
    indices = pc.sort_indices(
        table, [(name, "ascending") for name in columns]
    ).to_numpy()
    return table if (indices[:-1] < indices[1:]).all() else take_rows(table, indices)


def to_bytes(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes so that Spark can move it as one opaque value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(payload: bytes) -> pa.Table:
    """Deserialize a table produced by ``to_bytes``."""
    return pa.ipc.open_stream(payload).read_all()
