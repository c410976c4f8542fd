"""Ragged arrays: variable-length lists stored as a flat array of values plus offsets (bounds).

List ``i`` is ``values[bounds[i]:bounds[i + 1]]``. This matches Arrow's memory layout, so whole
batches pass between Spark and NumPy without creating a Python object per word or token.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets, starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_batch_slices(bounds: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices that group whole lists into batches of about ``batch_size`` values."""
    batch_starts = np.flatnonzero(np.diff(bounds[:-1] // batch_size, prepend=-1))
    return (
        slice(*span) for span in pairwise([*batch_starts.tolist(), len(bounds) - 1])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_bounds(lengths)


def as_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each list's raw bytes as one value."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
