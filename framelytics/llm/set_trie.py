"""A prefix tree over ordered sets, for an exact Jaccard similarity join of two size-bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from framelytics.llm.arrays import (
    run_start_mask,
    search_sorted,
    offsets_to_row_indices,
    run_offsets,
)

_FIRST_EDGE_TOKENS = 64
_LOOKUP_CELLS = 1 << 25


@dataclass(frozen=True)
class OrderedSets:
    """Token sets in CSR layout: set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, in ascending order.

    ``sizes`` also counts elements omitted from ``tokens`` because they are unique to one set. A set is only
    matched against higher-ranked sets, which halves a self-join and skips sets known to be in the same group.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray


class _Node:
    """A trie node for the sets that share a prefix, in lexicographic order. Its incoming edge is a run of tokens.

    An edge at most doubles the depth, so that probes that cannot match are pruned early on a long path.
    """

    def __init__(self, sets: OrderedSets, members: np.ndarray, depth: int):
        lengths = sets.offsets[members + 1] - sets.offsets[members]
        max_edge_length = min(lengths.min() - depth, max(depth, _FIRST_EDGE_TOKENS))
        first, last = (
            sets.tokens[start : start + max_edge_length]
            for start in sets.offsets[members[[0, -1]]] + depth
        )
        self.edge = first[: np.logical_and.accumulate(first == last).sum()]
        self.depth = depth + self.edge.size
        self.ending = members[lengths == self.depth]
        self.longest_rest = lengths.max() - self.depth
        self.smallest_size = sets.sizes[members].min()
        self.highest_rank = sets.ranks[members].max()
        self._sets, self._continuing = sets, members[lengths > self.depth]

    @cached_property
    def children(self) -> list[_Node]:
        return _build_child_nodes(self._sets, self._continuing, self.depth)


def _build_child_nodes(
    sets: OrderedSets, members: np.ndarray, depth: int
) -> list[_Node]:
    child_offsets = run_offsets(
        run_start_mask(sets.tokens[sets.offsets[members] + depth])
    )
    return [
        _Node(sets, members[start:stop], depth)
        for start, stop in pairwise(child_offsets)
    ]


class SetTrie:
    """A trie of sets in which shared prefixes are compared only once. Each set must list at least one token."""

    def __init__(self, sets: OrderedSets):
        self._vocabulary, token_ids = np.unique(sets.tokens, return_inverse=True)
        self._sets = OrderedSets(token_ids, sets.offsets, sets.sizes, sets.ranks)
        sort_keys = [
            path.tobytes()
            for path in np.split(token_ids.astype(">u4"), sets.offsets[1:-1])
        ]
        self._roots = _build_child_nodes(
            self._sets,
            np.array(sorted(range(sets.sizes.size), key=sort_keys.__getitem__), int),
            0,
        )

    def join(
        self, probes: OrderedSets, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probe index, stored set index and overlap of every matching pair.

        A pair matches if its Jaccard similarity is at least ``threshold_pct`` percent and the stored set ranks higher.
        """
        batch_size = max(_LOOKUP_CELLS // max(self._vocabulary.size, 1), 1)
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, probes.sizes.size, batch_size):
            matches.extend(
                self._descend(probes, start, start + batch_size, threshold_pct)
            )
        return tuple(np.concatenate(matches, axis=1))

    def _descend(
        self, probes: OrderedSets, start: int, stop: int, threshold_pct: int
    ) -> Iterator[np.ndarray]:
        """Traverse the trie with a batch of probes, tracking each probe's overlap with the current prefix."""
        offsets = probes.offsets[start : stop + 1]
        sizes = probes.sizes[start:stop]
        ranks = probes.ranks[start:stop]
        known_idx, tokens = search_sorted(
            probes.tokens[offsets[0] : offsets[-1]], self._vocabulary
        )
        probe_idx = offsets_to_row_indices(offsets)[known_idx]
        vocab_size = self._vocabulary.size
        has_token = np.zeros((vocab_size, sizes.size), bool)
        has_token[tokens, probe_idx] = True
        sorted_keys = probe_idx * vocab_size + tokens
        ends = np.searchsorted(probe_idx, np.arange(sizes.size), "right")

        def is_match(
            overlap: np.ndarray, active: np.ndarray, size: int, rank: int
        ) -> np.ndarray:
            return (
                (100 + threshold_pct) * overlap
                >= threshold_pct * (sizes[active] + size)
            ) & (ranks[active] < rank)

        all_probes = np.arange(sizes.size)
        initial_overlap = np.zeros(sizes.size, np.int64)
        stack = [(root, all_probes, initial_overlap) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + has_token[node.edge].sum(axis=0)[active]
            for member in node.ending:
                matched = is_match(
                    overlap, active, self._sets.sizes[member], self._sets.ranks[member]
                )
                yield np.stack(
                    [
                        start + active[matched],
                        np.full(matched.sum(), member),
                        overlap[matched],
                    ]
                )
            n_remaining = ends[active] - np.searchsorted(
                sorted_keys, active * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(n_remaining, node.longest_rest)
            can_match = is_match(
                max_overlap, active, node.smallest_size, node.highest_rank
            )
            if can_match.any():
                active, overlap = active[can_match], overlap[can_match]
                stack.extend((child, active, overlap) for child in node.children)
