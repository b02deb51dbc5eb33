"""Exact search for text spans similar to an item, using weighted Jaccard similarity of shingles.

Each shingle occurrence is weighted by its length in bytes, so that runs of short, common words count less.
Three properties prune the search without false negatives:

- Prefix filter: an item's most frequent shingles cannot match on their own while their share of its weight
  is below the threshold. A match must therefore contain one of the remaining shingles, the item's anchors.
- Length filter: a match weighs at most the item's weight divided by the threshold, which bounds how far
  it extends from its anchor.
- The best span starts and ends with a shingle of the item, since any other shingle only lowers the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from framelytics.llm.arrays import (
    run_start_mask,
    search_sorted,
    lengths_to_offsets,
    iter_row_ranges,
    concat_ranges,
    run_offsets,
)
from framelytics.llm.words import Words, window_hashes

_HIT_BATCH_SIZE = 1 << 19


class _Hits(NamedTuple):
    """Text shingles that also occur in an item, in text order. ``begin`` and ``end`` are cumulative weights."""

    text: np.ndarray
    word: np.ndarray
    shingle: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _shingle_weights(words: Words, width: int) -> np.ndarray:
    byte_offsets = lengths_to_offsets(words.byte_lengths)
    return byte_offsets[width:] - byte_offsets[:-width]


def _find_previous_occurrences(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return the position of each value ``lags`` occurrences earlier, or -1 if there is none."""
    keys = values * values.size + np.arange(values.size)
    sorted_keys = np.sort(keys)
    lagged_idx = np.searchsorted(sorted_keys, keys) - lags
    lagged_values, positions = np.divmod(
        sorted_keys.take(lagged_idx, mode="clip"), values.size
    )
    return np.where((lagged_idx >= 0) & (lagged_values == values), positions, -1)


class ShingleIndex:
    """An index of the ``width``-word shingles of the items at ``item_indices``. Each needs at least ``width`` words."""

    def __init__(
        self, items: Words, item_indices: np.ndarray, width: int, threshold: float
    ):
        self._width, self._threshold = width, threshold
        n_shingles = items.counts[item_indices] - width + 1
        starts = concat_ranges(items.offsets[item_indices], n_shingles)
        self._hashes, shingle_idx = np.unique(
            window_hashes(items.hashes(), width)[starts], return_inverse=True
        )
        entries = np.repeat(item_indices, n_shingles) * self._hashes.size + shingle_idx
        self._entries, first_idx, self._counts = np.unique(
            entries, return_index=True, return_counts=True
        )
        item_idx, shingle_idx = np.divmod(self._entries, self._hashes.size)
        weights = _shingle_weights(items, width)[starts[first_idx]] * self._counts
        self._totals = np.bincount(item_idx, weights).astype(np.int64)
        self._reaches = np.ceil(self._totals / threshold)

        frequency_order = np.lexsort(
            (weights, -np.bincount(shingle_idx)[shingle_idx], item_idx)
        )
        cum_weights = (
            np.cumsum(weights[frequency_order])
            - lengths_to_offsets(self._totals)[item_idx]
        )
        anchors = frequency_order[cum_weights / self._totals[item_idx] >= threshold]
        self._anchored_items = item_idx[anchors[np.argsort(shingle_idx[anchors])]]
        self._anchor_offsets = lengths_to_offsets(
            np.bincount(shingle_idx[anchors], minlength=self._hashes.size)
        )

    def search(
        self, texts: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield matches as (text index, item index, start word, word count, similarity).

        The results include the best match for each matching text and item pair.
        """
        hits = self._hits(texts, word_hashes)
        for regions in self._regions(hits):
            for item_idx, shared_idx, entries in self._candidates(hits, *regions):
                similarity, first, last = self._best_stretch(
                    item_idx, entries, hits.begin[shared_idx], hits.end[shared_idx]
                )
                if similarity >= self._threshold:
                    start = int(hits.word[shared_idx[first]])
                    stop = int(hits.word[shared_idx[last]]) + self._width
                    yield int(
                        hits.text[shared_idx[first]]
                    ), item_idx, start, stop - start, similarity

    def _hits(self, texts: Words, word_hashes: np.ndarray) -> _Hits:
        positions, shingle_idx = search_sorted(
            window_hashes(word_hashes, self._width), self._hashes
        )
        text_idx = texts.text_of(positions)
        cum_weights = lengths_to_offsets(_shingle_weights(texts, self._width))
        within_text = positions + self._width <= texts.offsets[text_idx + 1]
        columns = (
            text_idx,
            positions - texts.offsets[text_idx],
            shingle_idx,
            cum_weights[positions],
            cum_weights[positions + 1],
        )
        return _Hits(*(column[within_text] for column in columns))

    def _regions(
        self, hits: _Hits
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the regions around anchors as (item index, first hit, hit count), merging overlaps."""
        starts = self._anchor_offsets[hits.shingle]
        counts = self._anchor_offsets[hits.shingle + 1] - starts
        text_start, text_stop = (
            np.searchsorted(hits.text, hits.text, side) for side in ("left", "right")
        )
        for start, stop in iter_row_ranges(lengths_to_offsets(counts), _HIT_BATCH_SIZE):
            item_idx = self._anchored_items[
                concat_ranges(starts[start:stop], counts[start:stop])
            ]
            item_order = np.argsort(item_idx, kind="stable")
            item_idx = item_idx[item_order]
            anchor = np.repeat(np.arange(start, stop), counts[start:stop])[item_order]
            max_weight = self._reaches[item_idx]
            low = np.maximum(
                np.searchsorted(hits.begin, hits.end[anchor] - max_weight),
                text_start[anchor],
            )
            high = np.minimum(
                np.searchsorted(hits.end, hits.begin[anchor] + max_weight, "right"),
                text_stop[anchor],
            )
            is_new_region = run_start_mask(item_idx) | (low >= np.roll(high, 1))
            yield item_idx[is_new_region], low[is_new_region], high[
                run_offsets(is_new_region)[1:] - 1
            ] - low[is_new_region]

    def _candidates(
        self,
        hits: _Hits,
        item_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (item index, shared hits, index entries) for each region that shares enough weight with its item."""
        for start, stop in iter_row_ranges(lengths_to_offsets(sizes), _HIT_BATCH_SIZE):
            item_idx = item_indices[start:stop]
            hit_idx = concat_ranges(starts[start:stop], sizes[start:stop])
            region_idx = np.repeat(np.arange(item_idx.size), sizes[start:stop])
            shared_idx, entries = search_sorted(
                item_idx[region_idx] * self._hashes.size + hits.shingle[hit_idx],
                self._entries,
            )
            hit_idx = hit_idx[shared_idx]
            bounds = np.searchsorted(
                region_idx[shared_idx], np.arange(item_idx.size + 1)
            )
            weights = np.diff(
                lengths_to_offsets(hits.end[hit_idx] - hits.begin[hit_idx])[bounds]
            )
            for candidate in np.flatnonzero(
                weights / self._totals[item_idx] >= self._threshold
            ):
                region_slice = slice(bounds[candidate], bounds[candidate + 1])
                yield int(item_idx[candidate]), hit_idx[region_slice], entries[
                    region_slice
                ]

    def _best_stretch(
        self, item_idx: int, entries: np.ndarray, begins: np.ndarray, ends: np.ndarray
    ) -> tuple[float, int, int]:
        """Return the similarity and the first and last shared shingle of a region's best span.

        The span is only guaranteed to be the best if its similarity meets the threshold.
        """
        item_weight = self._totals[item_idx]
        max_weight = self._reaches[item_idx]
        weights = ends - begins
        # A shingle counts toward the intersection only as often as it occurs in the item.
        # A span starting at or before ``prev_positions`` has already reached that limit.
        prev_positions = _find_previous_occurrences(entries, self._counts[entries])
        min_starts = np.maximum(
            prev_positions + 1, np.searchsorted(begins, ends - max_weight)
        )
        upper_bounds = (
            np.cumsum(np.bincount(min_starts, weights, weights.size))
            - lengths_to_offsets(weights)[:-1]
        ) / item_weight
        stops = np.searchsorted(ends, begins + max_weight, "right")
        best = (0.0, 0, 0)
        for first in np.flatnonzero(upper_bounds >= self._threshold).tolist():
            if upper_bounds[first] > best[0]:
                span = slice(first, stops[first])
                intersection = np.cumsum(weights[span] * (prev_positions[span] < first))
                similarities = intersection / (
                    item_weight + ends[span] - begins[first] - intersection
                )
                last = int(similarities.argmax())
                if similarities[last] > best[0]:
                    best = (float(similarities[last]), first, first + last)
        return best
