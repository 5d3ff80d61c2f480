"""Helpers for ragged NumPy arrays, which tasks use to hold batches of texts or id lists.

A ragged array is a flat array plus its ``bounds`` (row offsets): row ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive rows with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_rows(
    flat: np.ndarray, bounds: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the rows at ``row_indices``, in that order, into a new ragged array."""
    starts = bounds[:-1].take(row_indices)
    lengths = bounds[1:].take(row_indices) - starts
    return flat.take(concat_ranges(starts, lengths)), lengths_to_bounds(lengths)


def row_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, flat.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(flat, bounds[:-1][non_empty])
    return sums


def arrow_to_ragged(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """View an Arrow string or binary column as a ragged array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def ragged_to_arrow(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View a ragged array as an Arrow binary column."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def lookup_indices(table: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index of each key in ``table``, or -1 if absent. Keys must be distinct.

    The hash table is built on ``keys``, since ``table`` is expected to be much larger.
    """
    key_indices = pc.index_in(table, value_set=keys).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(key_indices >= 0)
    positions = np.full(len(keys), -1)
    positions[key_indices[matched_rows]] = matched_rows
    return positions


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def slice_by_bytes(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary column into row slices of roughly ``target_bytes`` each."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    bytes_per_slice = sizes.sum() // max(1, round(sizes.sum() / target_bytes)) + 1
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // bytes_per_slice)
    ):
        yield slice(start, stop)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of one column to bound a task's memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()
