"""Conversions between Arrow columns and NumPy matrices."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

_WIDE_INT_TYPE = pa.decimal128(38, 0)
# Chunks of this size keep intermediate arrays in the CPU cache.
ELEMENTS_PER_CHUNK = 1 << 17


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """View one or more equal-length lists as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(values: np.ndarray) -> pa.Array:
    """Convert each row to an Arrow list, with one nesting level per additional axis."""
    lists = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        lists = split_into_lists(lists, width)
    return lists


def split_into_lists(values: pa.Array, width: int) -> pa.Array:
    """Split a column into consecutive lists of ``width`` values."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def as_decimals(integers: np.ndarray) -> pa.Array:
    """Convert 64-bit or Python integers to a ``decimal(38,0)`` column."""
    if integers.dtype == object:
        return pa.array(integers.tolist(), _WIDE_INT_TYPE)
    return pa.array(integers).cast(_WIDE_INT_TYPE)


def chunk_slices(
    row_sizes: np.ndarray, elements: int = ELEMENTS_PER_CHUNK
) -> list[slice]:
    """Return contiguous row slices whose total size exceeds ``elements`` by at most one row."""
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // elements, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_sizes)])
    ]


def group_row_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )


def per_length(
    vectors: pa.Array,
    compute: Callable[[np.ndarray], pa.Array],
    elements: int = ELEMENTS_PER_CHUNK,
) -> pa.Array:
    """Apply ``compute`` to matrices of equal-length vectors, preserving row order."""
    lengths = vectors.value_lengths().to_numpy()
    order = np.argsort(lengths, kind="stable")
    chunk_ids = np.cumsum(lengths[order]) // elements
    groups = np.split(
        order, np.flatnonzero(np.diff(lengths[order]) | np.diff(chunk_ids)) + 1
    )
    results = [compute(as_matrix(vectors.take(indices))) for indices in groups]
    return pa.concat_arrays(results).take(np.argsort(order))
