"""NumPy and Arrow helpers for ragged arrays, stored as flat values and row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(offsets.size - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    changed = np.ones(columns[0].size, bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_offsets(start_mask: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs that start wherever ``start_mask`` is true."""
    return np.append(np.flatnonzero(start_mask), start_mask.size)


def iter_row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of up to ``limit`` values each. An oversized row gets its own range."""
    start = 0
    while start < offsets.size - 1:
        stop = max(
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def search_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_array``, and their positions in it."""
    positions = np.searchsorted(sorted_array, values)
    found = (
        np.flatnonzero(sorted_array.take(positions, mode="clip") == values)
        if sorted_array.size
        else positions[:0]
    )
    return found, positions[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def get_bytes_and_offsets(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose row ``i`` holds the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
