"""Detect benchmark items in training documents, including exact, partial and edited copies.

The items' shingles are indexed, and each document is searched for the span of any length that is most
similar to each item. The search scans the corpus in place, without a shuffle.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, sha2, struct, when

from framelytics.llm.arrays import binary_column, get_bytes_and_offsets
from framelytics.llm.corpus import map_texts, null_to_empty, select_texts
from framelytics.llm.stretches import ShingleIndex
from framelytics.llm.words import Words
from framelytics.operators.scans import sum_before
from framelytics.runtime import materialize

# Minimum size counted per item, which also bounds the number of items in a shard.
_MIN_ITEM_BYTES = 1024
_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)],
    np.uint8,
)
_LEAK_COLUMNS = ("doc_id", "item_id", "start", "n_words")
_LEAK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_LEAK_COLUMNS, pa.int64()),
        "similarity": pa.float64(),
        "unnamed": pa.string(),
    }
)


def _normalize_words(texts: pa.Array) -> Words:
    """Lowercase the texts and split them into words made of letters, marks and digits."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return Words(
        binary_column(_PUNCTUATION_TO_SPACE.take(data), offsets).view(pa.string())
    )


class _Matcher:
    """Matches documents against one benchmark shard, which is indexed once per task."""

    def __init__(self, items: pa.Table, settings: Decontaminator):
        self._ids = items["item_id"].to_pylist()
        words = _normalize_words(items["text"])
        widths = np.minimum(words.counts, settings.shingle_words)
        self._indexes = [
            ShingleIndex(
                words, np.flatnonzero(widths == width), width, settings.threshold
            )
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        docs = _normalize_words(batch["text"])
        best_matches = {}
        hashes = docs.hashes()
        for index in self._indexes:
            for doc_idx, item_idx, start, n_words, similarity in index.search(
                docs, hashes
            ):
                match = (-similarity, start, n_words)
                best_matches[doc_idx, item_idx] = min(
                    match, best_matches.get((doc_idx, item_idx), match)
                )
        doc_ids = batch["doc_id"].to_pylist()

        def get_fallback_key(doc_idx: int) -> str:
            return (
                hashlib.sha256(batch["text"][doc_idx].as_buffer()).hexdigest()
                if doc_ids[doc_idx] is None
                else ""
            )

        rows = [
            (
                doc_ids[doc_idx],
                self._ids[item_idx],
                start,
                n_words,
                -neg_similarity,
                get_fallback_key(doc_idx),
            )
            for (doc_idx, item_idx), (
                neg_similarity,
                start,
                n_words,
            ) in best_matches.items()
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(_LEAK_SCHEMA.names, row)) for row in rows], _LEAK_SCHEMA
        )


def _fallback_doc_key() -> Column:
    """Return a fallback join key: the text's SHA-256 if ``doc_id`` is null, otherwise an empty string."""
    return (
        when(col("doc_id").isNull(), sha2(null_to_empty("text"), 256))
        .otherwise("")
        .alias("unnamed")
    )


def _document_join_condition(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["unnamed"] == right["unnamed"]
    )


@dataclass(frozen=True)
class Decontaminator:
    """Finds document spans whose weighted Jaccard similarity to a benchmark item is at least ``threshold``.

    Case and punctuation are ignored. A matching span may be shorter or longer than the item.
    An item with fewer than ``shingle_words`` words must appear in full. Null texts, texts without words
    and empty tables produce no matches. The benchmark (``item_id``, ``text``) is broadcast in
    shards of ``shard_bytes``, each of which requires one pass over the corpus.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if self.threshold <= 0:
            raise ValueError(
                "threshold must be above 0, or every document would match every item"
            )

    def find_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best match per row and item: ``doc_id``, ``item_id``, ``start``, ``n_words``, ``similarity``.

        ``start`` is a zero-based word offset. Ties are broken by earliest start, then by shortest span.
        Benchmark items are deduplicated.
        """
        return self._leaks(docs, benchmark).drop("unnamed")

    def _leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = (
            benchmark.selectExpr("bigint(item_id) AS item_id", "text")
            .filter("text IS NOT NULL")
            .distinct()
        )
        with_sizes = items.selectExpr(
            "*", f"greatest(octet_length(text), {_MIN_ITEM_BYTES}) AS size"
        )
        with_offsets = materialize(
            sum_before(with_sizes, ["item_id", "text"], "size", "before")
        )
        (max_offset,) = with_offsets.select(F.max("before")).first()
        shards = (
            with_offsets.filter(
                floor(col("before") / self.shard_bytes) == shard
            ).select("item_id", "text")
            for shard in range(math.floor((max_offset or 0) / self.shard_bytes) + 1)
        )
        return reduce(
            lambda a, b: a.union(b),
            (self._scan(docs, shard.toArrow()) for shard in shards),
        )

    def _scan(self, docs: DataFrame, items: pa.Table) -> DataFrame:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
        schema = ", ".join(
            [
                *(f"{name} bigint" for name in _LEAK_COLUMNS),
                "similarity double",
                "unnamed string",
            ]
        )
        return map_texts(
            docs,
            lambda batches: map(_Matcher(broadcast_items.value, self).leaks, batches),
            schema,
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated``, ``n_items`` matched and maximum ``similarity`` (0 if none).

        Rows with the same id get the same result. Rows with a null id are evaluated on their own text.
        """
        leaks = materialize(self._leaks(docs, benchmark)).groupBy("doc_id", "unnamed")
        stats = leaks.agg(
            count_distinct("item_id").alias("n_items"),
            F.max("similarity").alias("similarity"),
        )
        doc_keys = select_texts(docs).select("doc_id", _fallback_doc_key())
        joined = doc_keys.join(
            stats, _document_join_condition(doc_keys, stats), "left"
        ).drop(stats["doc_id"])
        flagged = joined.selectExpr(
            "doc_id", "similarity IS NOT NULL AS contaminated", "n_items", "similarity"
        )
        return flagged.fillna(0, ["n_items", "similarity"])

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows that ``flag`` marks as contaminated, preserving all columns."""
        contaminated_keys = materialize(
            self._leaks(docs, benchmark).select("doc_id", "unnamed").distinct()
        )
        rows = docs.select("doc_id", _fallback_doc_key(), struct("*").alias("row"))
        return rows.join(
            contaminated_keys,
            _document_join_condition(rows, contaminated_keys),
            "left_anti",
        ).select("row.*")
