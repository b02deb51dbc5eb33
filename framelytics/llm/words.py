"""Vectorized word splitting for batches of texts, and hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from framelytics.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


class Words:
    """The words of a batch of texts as one flat sequence. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self._data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self._in_word = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self._starts = np.ascontiguousarray(boundaries[0::2])
        self.byte_lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        return binary_column(
            self._data[self._in_word], lengths_to_offsets(self.byte_lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashing of short words is vectorized, eight bytes at a time."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(self._data.size, "<u8", padded, strides=(1,))
        hashes = self.byte_lengths.astype(np.uint64) * _HASH_MULTIPLIER
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = (
                np.flatnonzero(self.byte_lengths > offset) if offset else slice(None)
            )
            mask = _LOW_BYTE_MASKS.take(
                self.byte_lengths[remaining] - offset, mode="clip"
            )
            hashes[remaining] = mix64(
                hashes[remaining]
                ^ (uint64_view[self._starts[remaining] + offset] & mask)
            )
        for word_index in np.flatnonzero(self.byte_lengths > _SHORT_WORD_BYTES):
            start = self._starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._data[start : start + self.byte_lengths[word_index]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each complete sliding window of ``width`` words."""
    n_windows = max(hashes.size - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
