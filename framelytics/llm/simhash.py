"""SimHash fingerprints of sliding windows, and an exact search for fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from framelytics.llm.arrays import lengths_to_offsets, iter_row_ranges, concat_ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


def sliding_simhashes(
    features: np.ndarray, window_sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits, with the bitwise majority of every such window of 64-bit ``features``.

    A window's bit counts are the difference of two prefix sums. The sums may overflow, as long as
    the difference fits their dtype.
    """
    window_sizes = [size for size in window_sizes if size <= features.size]
    counter_dtype = np.min_scalar_type(2 * max(window_sizes, default=0))
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.zeros((features.size + 1, 64), counter_dtype)
    # Add several counters at once as one 64-bit word. Carries between counters cancel out on subtraction.
    packed = prefix_sums.view(np.uint64)
    np.cumsum(
        bits.astype(counter_dtype, copy=False).view(np.uint64), axis=0, out=packed[1:]
    )
    for size in window_sizes:
        bit_counts = (packed[size:] - packed[:-size]).view(counter_dtype)
        yield size, np.packbits(bit_counts.ravel() > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing, from Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

    Fingerprints within ``radius`` of each other differ by at most ``radius // 4`` bits in one of their four
    blocks. Each block is indexed under every value within that distance, so a search has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            postings = (np.argsort(keys, kind="stable") // flip_masks.size).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), postings)
            )
        self._fingerprints = fingerprints

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, indexed fingerprint) pairs within the radius, as two index arrays."""
        matches = [np.zeros(0, np.int64)]
        for keys, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(keys))
            keys = keys[hits].astype(np.int64)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            for start, stop in iter_row_ranges(
                lengths_to_offsets(counts), _CANDIDATE_BATCH_SIZE
            ):
                query_idx = np.repeat(hits[start:stop], counts[start:stop])
                candidate_idx = postings[
                    concat_ranges(starts[start:stop], counts[start:stop])
                ]
                within_radius = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[candidate_idx]
                    )
                    <= self._radius
                )
                matches.append(
                    query_idx[within_radius] * self._fingerprints.size
                    + candidate_idx[within_radius]
                )
        return np.divmod(np.unique(np.concatenate(matches)), self._fingerprints.size)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
