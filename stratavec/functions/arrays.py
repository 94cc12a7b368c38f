"""Conversions between Arrow columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _combine_chunks(column).to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_numpy(_combine_chunks(column).flatten()).reshape(len(column), -1)


def to_padded_matrix(column: pa.Array | pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Convert a non-empty column of integer lists to a matrix, right-padding shorter lists with `fill_value`."""
    lists = _combine_chunks(column)
    lengths = to_numpy(lists.value_lengths())
    matrix = np.full((len(lists), lengths.max()), fill_value, dtype=np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = to_numpy(lists.flatten())
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def pack_rows(matrix: np.ndarray, dtype: str = "<f4") -> pa.Array:
    """Serialize each matrix row to bytes so that Spark can shuffle it without per-element overhead."""
    packed = np.ascontiguousarray(matrix, dtype=dtype)
    row_type = pa.binary(packed.itemsize * matrix.shape[1])
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(packed)]
    ).cast(pa.binary())


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: str = "<f4"
) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a float32 matrix."""
    return (
        np.frombuffer(b"".join(to_numpy(column)), dtype=dtype)
        .reshape(-1, width)
        .astype(np.float32, copy=False)
    )


def split_by_null(
    batches: Iterator[pa.RecordBatch], column: str
) -> tuple[pa.Table, pa.Table]:
    """Split rows into (non-null, null) tables by `column`. If there are no batches, neither table has columns."""
    splits = [
        (batch.filter(batch[column].is_valid()), batch.filter(batch[column].is_null()))
        for batch in batches
    ]
    return (
        tuple(map(pa.Table.from_batches, zip(*splits)))
        if splits
        else (pa.table({}), pa.table({}))
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each uint64 key to a pseudorandom uint64 with the SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)
