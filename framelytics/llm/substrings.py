"""Removing repeated passages from a corpus with Aho-Corasick automata.

1. A census of sampled half-windows rules out most text as unique.
2. The remaining windows meet by fingerprint, which confirms those that recur. Each chunk of the
   corpus sends a window once, however often it has it.
3. The text of each recurring passage is quoted from an earlier place, and sent to the chunk that
   repeats it. A chunk quotes for the next chunk only, so none serves a popular passage to all.
4. Each chunk compiles its passages into automata of bounded size, and streams all its documents
   through them. Every occurrence after the quoted place is removed.

The automata are sharded by who needs them, so the work grows with the corpus and not with corpus
times shards. Fingerprints only propose: a word goes only where the very same words stood earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from framelytics.llm.arrays import (
    run_start_mask,
    list_column,
    mix64,
    lengths_to_offsets,
    iter_row_ranges,
    concat_ranges,
    run_offsets,
)
from framelytics.llm.census import FingerprintCounter
from framelytics.llm.corpus import CHUNK_BYTES, ChunkedCorpus
from framelytics.llm.parcels import FAN_OUT, ShuffleRoute, unpack_messages
from framelytics.llm.words import Words, window_hashes
from framelytics.runtime import ship_library

# Longer passages are split into overlapping parts, because an automaton recurses to the depth of its longest key.
_PASSAGE_WINDOWS = 512
_SYMBOL_BITS = 5

_POSITION_FIELDS = {"docs": "bigint", "starts": "int", "opens": "boolean"}
_WINDOW_FIELDS = {"keys": "bigint", **_POSITION_FIELDS, "again": "boolean"}
_REQUEST_FIELDS = {
    "origin_docs": "bigint",
    "origin_starts": "int",
    "readers": "bigint",
    **_POSITION_FIELDS,
}
_PASSAGE_SCHEMA = "chunk bigint, origin_doc bigint, origin_start int, passage string"
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, kept_text string"""


@dataclass(frozen=True)
class SubstringDedup:
    """Removes each word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Duplicates are detected in the original
    input, before any removal. Words are split on ASCII whitespace and compared without normalization.
    ``chunk_bytes`` and ``automaton_words`` bound a task's memory, and ``fan_out`` configures the
    ``ShuffleRoute``. None of these three affects the result.
    """

    window: int = 20
    chunk_bytes: int = CHUNK_BYTES
    automaton_words: int = 300_000
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("a window needs two words at least")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges and ``kept_text`` per document.

        Ranges are zero-based and end-exclusive. Kept words are joined by a single space. A null text
        has no words, and no words are removed from a text shorter than a window. Rows with a null
        ``doc_id`` cannot be ordered and are dropped; rows that share a ``doc_id`` are deduplicated,
        keeping the text that sorts last. Empty input returns no rows.
        """
        ship_library(docs.sparkSession)
        chunks = ChunkedCorpus(docs, self.chunk_bytes)
        counter = FingerprintCounter(chunks.count, self.fan_out)
        bucket_route = counter.to_buckets(_WINDOW_FIELDS)
        chunk_route = counter.to_chunks(_REQUEST_FIELDS)
        anchor_counts = counter.take(chunks, self._anchor_hashes)
        windows = bucket_route.deliver(
            chunks.apply_with(
                anchor_counts,
                partial(self._suspect_windows, counter, bucket_route),
                bucket_route.schema,
            )
        )
        requests = chunk_route.deliver(
            windows.groupBy("bucket").applyInArrow(
                lambda group: _build_verification_requests(group, chunk_route),
                chunk_route.schema,
            )
        )
        passages = chunks.apply_with(requests, self._quote, _PASSAGE_SCHEMA)
        return chunks.apply_with(passages, self._remove, _RESULT_SCHEMA)

    @property
    def _half(self) -> int:
        return (self.window + 1) // 2

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all half-window hashes, the window start positions, and the position of each window's anchor.

        The anchor is the minimizer of the half-windows. Equal windows have equal anchors, and adjacent ones usually share one.
        """
        half_hashes = window_hashes(words.hashes(), self._half)
        starts = words.window_starts(self.window)
        minimizers = half_hashes << 32 | np.arange(half_hashes.size, dtype=np.uint64)
        covered = 1
        halves_per_window = self.window - self._half + 1
        while covered < halves_per_window:
            step = min(covered, halves_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return half_hashes, starts, (minimizers[starts] & 0xFFFFFFFF).view(np.int64)

    def _anchor_hashes(self, chunk: pa.Table) -> np.ndarray:
        half_hashes, _, anchors = self._anchors(Words(chunk["text"]))
        return half_hashes[anchors[run_start_mask(anchors)]]

    def _suspect_windows(
        self,
        counter: FingerprintCounter,
        route: ShuffleRoute,
        chunk: pa.Table,
        anchor_counts: pa.Table,
    ) -> pa.Table:
        """Return the first occurrence in this chunk of each window whose anchor occurs more than once.

        ``opens`` marks the start of a passage, and is set unless a window and its predecessor only occur
        together in this chunk. So wherever one window of a passage occurs in this chunk, the whole passage does.
        """
        words = Words(chunk["text"])
        half_hashes, starts, anchors = self._anchors(words)
        runs = run_offsets(run_start_mask(anchors))
        starts = starts[
            np.repeat(
                counter.counts(half_hashes[anchors[runs[:-1]]], anchor_counts) > 1,
                np.diff(runs),
            )
        ]
        prefix_hashes = half_hashes[starts]
        suffix_hashes = half_hashes[starts + self.window - self._half]
        keys = (mix64(prefix_hashes) + suffix_hashes).view(np.int64)
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )

        first_seen = starts[first_indices][inverse]
        span_offsets = run_offsets(
            run_start_mask(starts - np.arange(starts.size), starts - first_seen)
        )
        is_passage_start = np.zeros(half_hashes.size + 1, bool)
        is_passage_start[first_seen[span_offsets[:-1]]] = is_passage_start[
            first_seen[span_offsets[1:] - 1] + 1
        ] = True

        first_indices = np.sort(first_indices)
        positions = starts[first_indices]
        text_indices = words.text_of(positions)
        return route.pack(
            chunk,
            (prefix_hashes[first_indices] + mix64(suffix_hashes[first_indices]))
            % counter.buckets,
            keys=keys[first_indices],
            docs=chunk["doc_id"].to_numpy()[text_indices],
            starts=(positions - words.offsets[text_indices]).astype(np.int32),
            opens=is_passage_start[positions],
            again=counts[inverse[first_indices]] > 1,
        )

    def _quote(self, chunk: pa.Table, requests: pa.Table) -> pa.Table:
        """Merge requested windows that are consecutive in both origin and target into passages, and fetch their text."""
        columns = unpack_messages(
            requests,
            "docs",
            "starts",
            "opens",
            "readers",
            "origin_docs",
            "origin_starts",
        )
        order = np.lexsort((columns[1], columns[0]))
        doc_ids, starts, is_passage_start, target_chunks, origin_docs, origin_starts = (
            column[order] for column in columns
        )
        indices = np.arange(starts.size)
        is_run_start = run_start_mask(
            doc_ids,
            starts - indices,
            origin_docs,
            origin_starts - indices,
            starts // _PASSAGE_WINDOWS,
        )
        runs = run_offsets(is_passage_start | is_run_start)
        run_starts = runs[:-1]
        lengths = np.diff(runs) + self.window - 1

        unique_origin_docs, text_indices = np.unique(
            origin_docs[run_starts], return_inverse=True
        )
        words = Words(
            chunk["text"].take(
                np.searchsorted(chunk["doc_id"].to_numpy(), unique_origin_docs)
            )
        )
        passage_words = words.strings().take(
            concat_ranges(
                words.offsets[text_indices] + origin_starts[run_starts], lengths
            )
        )
        return pa.table(
            {
                "chunk": target_chunks[run_starts],
                "origin_doc": origin_docs[run_starts],
                "origin_start": origin_starts[run_starts],
                "passage": pc.binary_join(
                    list_column(passage_words, lengths_to_offsets(lengths)), " "
                ),
            }
        )

    def _occurrences(
        self, words: Words, passages: Words
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, start word, end word, passage index) for each match. ``passages`` must be distinct."""
        symbols, width = _encode_words(
            pa.concat_arrays([words.strings(), passages.strings()])
        )
        documents = [
            symbols[start:stop] for start, stop in pairwise(words.offsets * width)
        ]
        keys = [
            symbols[start:stop]
            for start, stop in pairwise((words.offsets[-1] + passages.offsets) * width)
        ]
        for shard in iter_row_ranges(passages.offsets, self.automaton_words):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for passage_index in range(*shard):
                automaton.add_word(keys[passage_index], passage_index)
            automaton.make_automaton()
            for text_index, document in enumerate(documents):
                for last, passage_index in automaton.iter(document):
                    yield text_index, (last + 1 - len(keys[passage_index])) // width, (
                        last + 1
                    ) // width, passage_index

    def _remove(self, chunk: pa.Table, passages: pa.Table) -> pa.Table:
        words = Words(chunk["text"])
        doc_ids = chunk["doc_id"].to_pylist()
        origins = list(
            zip(
                passages["origin_doc"].to_pylist(), passages["origin_start"].to_pylist()
            )
        )
        is_removed = np.zeros(words.offsets[-1], bool)
        doc_offsets = words.offsets.tolist()
        for text_index, start, end, passage_index in self._occurrences(
            words, Words(passages["passage"])
        ):
            if origins[passage_index] < (doc_ids[text_index], start):
                is_removed[
                    doc_offsets[text_index] + start : doc_offsets[text_index] + end
                ] = True
        kept_offsets = lengths_to_offsets(~is_removed)[words.offsets]
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "removed": _as_ranges(words, np.flatnonzero(is_removed)),
                "kept_text": pc.binary_join(
                    list_column(words.strings().filter(~is_removed), kept_offsets), " "
                ),
            }
        )


def _build_verification_requests(windows: pa.Table, route: ShuffleRoute) -> pa.Table:
    """Request the text of each repeated window from its previous occurrence, or from itself if it is the first."""
    columns = unpack_messages(
        windows, "keys", "docs", "starts", "opens", "again", "chunk"
    )
    order = np.lexsort((columns[2], columns[1]))
    keys, doc_ids, starts, is_passage_start, repeats_in_chunk, chunk_ids = (
        column[order] for column in columns
    )
    key_order = np.argsort(keys, kind="stable")
    duplicate_indices = np.flatnonzero(~run_start_mask(keys[key_order]))
    origins = np.arange(keys.size)
    origins[key_order[duplicate_indices]] = key_order[duplicate_indices - 1]
    is_repeated = repeats_in_chunk | (origins != np.arange(keys.size))
    origins = origins[is_repeated]
    return route.pack(
        windows,
        chunk_ids[origins],
        origin_docs=doc_ids[origins],
        origin_starts=starts[origins],
        readers=chunk_ids[is_repeated],
        docs=doc_ids[is_repeated],
        starts=starts[is_repeated],
        opens=is_passage_start[is_repeated],
    )


def _encode_words(words: pa.StringArray) -> tuple[str, int]:
    """Dictionary-encode words as fixed-width symbol sequences. Return the encoded string and the symbols per word.

    Each position within a word uses a separate alphabet, so matches always align with word boundaries.
    """
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    width = len(encoded.dictionary).bit_length() // _SYMBOL_BITS + 1
    symbols = np.empty((word_ids.size, width), np.uint8)
    for position in range(width):
        symbols[:, position] = (word_ids >> _SYMBOL_BITS * position) % (
            1 << _SYMBOL_BITS
        ) + (position + 1 << _SYMBOL_BITS)
    return symbols.tobytes().decode("latin-1"), width


def _as_ranges(words: Words, word_indices: np.ndarray) -> pa.ListArray:
    """Merge ``word_indices`` into contiguous ranges for each text."""
    text_indices = words.text_of(word_indices)
    positions = word_indices - words.offsets[text_indices]
    runs = run_offsets(
        run_start_mask(text_indices, positions - np.arange(positions.size))
    )
    spans = pa.StructArray.from_arrays(
        [positions[runs[:-1]], positions[runs[1:] - 1] + 1], ["start", "end"]
    )
    return list_column(
        spans, np.searchsorted(text_indices[runs[:-1]], np.arange(words.offsets.size))
    )
