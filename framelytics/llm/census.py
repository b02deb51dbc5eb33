"""Count fingerprints across a corpus, shuffling only a few bytes per fingerprint.

Most n-grams occur once, and identifying them lets deduplication skip most of the text. Each chunk
pre-aggregates its fingerprints and shuffles the partial counts to buckets. Each bucket sums them and
returns totals only for repeated fingerprints. Fingerprints are truncated to a bucket id plus 32 bits,
so a few collide: counts are never underestimated, and every chunk receives the same total. There are as
many buckets as chunks, which keeps the collision rate and per-task memory constant as the corpus grows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framelytics.llm.arrays import search_sorted
from framelytics.llm.corpus import ChunkedCorpus
from framelytics.llm.parcels import FAN_OUT, ShuffleRoute, unpack_messages

_COUNT_FIELDS = {"keys": "int", "counts": "int"}


@dataclass(frozen=True)
class FingerprintCounter:
    buckets: int
    fan_out: int = FAN_OUT

    def to_buckets(self, fields: Mapping[str, str]) -> ShuffleRoute:
        return ShuffleRoute("chunk", "bucket", fields, self.buckets, self.fan_out)

    def to_chunks(self, fields: Mapping[str, str]) -> ShuffleRoute:
        return ShuffleRoute("bucket", "chunk", fields, self.buckets, self.fan_out)

    def _shortened(self, fingerprints: np.ndarray) -> np.ndarray:
        bucket = ((fingerprints >> 32) * self.buckets) >> 32
        return (bucket << 32 | fingerprints & 0xFFFFFFFF).view(np.int64)

    def take(
        self, chunks: ChunkedCorpus, fingerprint_func: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Count the uint64 values from ``fingerprint_func(chunk)``. Return totals above 1 as messages keyed by chunk."""
        bucket_route = self.to_buckets(_COUNT_FIELDS)
        chunk_route = self.to_chunks(_COUNT_FIELDS)

        def count_chunk(chunk: pa.Table) -> pa.Table:
            truncated, counts = np.unique(
                self._shortened(fingerprint_func(chunk)), return_counts=True
            )
            return bucket_route.pack(
                chunk,
                truncated >> 32,
                keys=truncated.astype(np.int32),
                counts=counts.astype(np.int32),
            )

        def merge_counts(messages: pa.Table) -> pa.Table:
            keys, counts, chunk_ids = unpack_messages(
                messages, "keys", "counts", "chunk"
            )
            _, key_indices = np.unique(keys, return_inverse=True)
            totals = (
                np.bincount(key_indices, counts)
                .clip(max=np.iinfo(np.int32).max)
                .astype(np.int32)[key_indices]
            )
            is_repeated = totals > 1
            return chunk_route.pack(
                messages,
                chunk_ids[is_repeated],
                keys=keys[is_repeated],
                counts=totals[is_repeated],
            )

        partial_counts = bucket_route.deliver(
            chunks.apply(count_chunk, bucket_route.schema)
        )
        return chunk_route.deliver(
            partial_counts.groupBy("bucket").applyInArrow(
                merge_counts, chunk_route.schema
            )
        )

    def counts(self, fingerprints: np.ndarray, messages: pa.Table) -> np.ndarray:
        """Look up the corpus-wide count of each of a chunk's fingerprints in its ``messages`` from ``take``."""
        keys, totals, buckets = unpack_messages(messages, "keys", "counts", "bucket")
        repeated_keys = buckets << 32 | keys.view(np.uint32)
        order = np.argsort(repeated_keys)
        found, positions = search_sorted(
            self._shortened(fingerprints), repeated_keys[order]
        )
        counts = np.ones(fingerprints.size, np.int32)
        counts[found] = totals[order[positions]]
        return counts
