"""Ragged array helpers for use within a task. Rows are stored as a flat array of values plus *bounds* (row offsets).

Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges with the given starts, lengths and step."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - step * bounds[:-1], lengths) + np.arange(
        0, step * bounds[-1], step
    )


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(
        values.astype(dtype, copy=False), bounds[:-1][non_empty]
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


class Distinct(NamedTuple):
    """Sorted unique ``hashes``, the index of each one's ``first`` occurrence, and the inverse indices (``entry``)."""

    hashes: np.ndarray
    first: np.ndarray
    entry: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Distinct":
        """Deduplicate unsigned 64-bit hashes. Equivalent to ``np.unique``, but several times faster.

        Each index is packed into the low bits of its hash, so a plain sort gives a nearly sorted permutation.
        A stable argsort then corrects the few remaining inversions.
        """
        index_bits = len(hashes).bit_length()
        packed = np.sort(
            hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
        )
        order = (packed & (1 << index_bits) - 1).view(np.int64)
        nearly_sorted = hashes.take(order)
        correction = nearly_sorted.argsort(kind="stable")
        order = order.take(correction)
        sorted_hashes = nearly_sorted.take(correction)
        starts = np.flatnonzero(run_start_mask(sorted_hashes))
        inverse = np.empty_like(order)
        inverse[order] = row_indices(np.append(starts, len(hashes)))
        return cls(sorted_hashes.take(starts), order.take(starts), inverse)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to values and bounds. Null lists are treated as empty."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(rows: Sequence[np.ndarray], dtype: type) -> pa.Array:
    """Convert NumPy arrays to an Arrow list column."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_bounds([len(row) for row in rows]), pa.int32()), values
    )


def from_bytes(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into ``dtype`` values and bounds. Null rows are treated as empty."""
    column = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack rows of numbers or fixed-width records into a binary column, which Spark transfers without unpacking."""
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(bounds * item_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def iter_slices(
    columns: Iterable[pa.Array], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split string or binary columns at row boundaries into slices that exceed ``n_bytes`` by at most one row."""
    for column in columns:
        row_offsets = lengths_to_bounds(
            pc.binary_length(column).fill_null(0).to_numpy()
        )[:-1]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(row_offsets // n_bytes)), len(column)]
        ):
            yield column[start:stop]
