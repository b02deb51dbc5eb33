"""Helpers to read documents, pass them to Python in bounded batches and materialize intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    transform,
    xxhash64,
)

from framelytics.llm.arrays import lengths_to_offsets, iter_row_ranges
from framelytics.runtime import (
    materialized,
    session_settings,
    ship_library,
    ensure_parallelism,
)

# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

BATCH_BYTES = 1 << 20
CHUNK_BYTES = 4 << 20

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of repeated references or optimizer rewrites."""
    return transform(array(value), lambda bound: body(bound))[0]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames on shared storage until the context exits.

    Materialized data survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    ship_library(spark)
    with session_settings(spark, _WORKSPACE_SETTINGS), ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of text. Documents are never split."""
    for batch in batches:
        for start, stop in iter_row_ranges(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()), limit
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` map-side to small batches of ``doc_id`` and ``text``."""
    ship_library(docs.sparkSession)
    return ensure_parallelism(select_texts(docs)).mapInArrow(
        lambda batches: func(split_batches(batches)), schema
    )


class ChunkedCorpus:
    """A corpus hash-partitioned by ``doc_id`` into chunks of about ``chunk_bytes`` of text.

    The chunk count scales with the measured corpus size, and duplicate texts are spread across all chunks.
    Applied functions receive each chunk as a table of ``chunk``, ``doc_id`` and ``text`` sorted by id.
    Rows with a null id are dropped, and rows sharing an id are deduplicated to the text that sorts last.
    Deduplication starts map-side, so a repeated id cannot skew a chunk. All functions applied in one
    query reuse the same shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES):
        valid_docs = select_texts(docs).filter("doc_id IS NOT NULL")
        by_id = valid_docs.groupBy("doc_id")
        sizes = by_id.agg(
            F.max(octet_length("text")).alias("n_bytes"), count("*").alias("n_rows")
        )
        total_bytes, has_duplicate_ids = sizes.selectExpr(
            "sum(n_bytes + 16L)", "any(n_rows > 1)"
        ).first()
        self._texts = (
            by_id.agg(F.max("text").alias("text")) if has_duplicate_ids else valid_docs
        )
        self.count = max(
            math.ceil((total_bytes or 0) / chunk_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

    def _grouped(self) -> GroupedData:
        chunk = pmod(xxhash64("doc_id"), lit(self.count))
        return (
            self._texts.select(chunk, "doc_id", "text")
            .toDF("chunk", "doc_id", "text")
            .groupBy("chunk")
        )

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(chunk)`` to each chunk and return the combined rows."""
        return self._grouped().applyInArrow(
            lambda chunk: func(chunk.sort_by("doc_id")), schema
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``messages`` on the ``chunk`` column and apply ``func(chunk, chunk_messages)`` to each chunk."""
        cogrouped = self._grouped().cogroup(messages.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda chunk, chunk_messages: func(chunk.sort_by("doc_id"), chunk_messages),
            schema,
        )
