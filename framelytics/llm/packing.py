"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from framelytics.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from framelytics.llm.corpus import map_texts
from framelytics.llm.packing_plan import Configuration, plan_sequences
from framelytics.llm.tokens import Vocabulary
from framelytics.runtime import materialize, session_settings

CAPACITY = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_slots",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_MAX_BROADCAST_ROWS = 1_000_000
_SPLITS_PER_TASK = 8


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize and split documents, returning ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` per piece.

    A document longer than ``capacity`` is split into full-length pieces, except that the first may be
    shorter. ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = vocabulary.encode(batch["text"])
            n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            piece_offsets = lengths_to_offsets(n_full + 1)
            doc_idx = offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(doc_idx.size) - piece_offsets[doc_idx]
            bounds = lengths_to_offsets(
                np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "ids": binary_column(ids, bounds),
                }
            )

    return map_texts(docs, tokenize_and_split, _PIECE_SCHEMA)


def _build_slots(plan: Counter[Configuration]) -> list[tuple[int, ...]]:
    """Number the slots for each length from 0, returning one ``_SLOT_COLUMNS`` row per configuration and length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pieces, n_sequences in sorted(plan.items()):
        offset = 0
        for length, run in groupby(pieces):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return slots


def _create_plan_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    df = spark.createDataFrame(pa.table(dict(zip(names, columns))))
    return broadcast(df) if len(rows) <= _MAX_BROADCAST_ROWS else df


def split_lengths(
    histogram: Mapping[int, int], n_splits: int
) -> list[tuple[int, int, int]]:
    """Return (length, first group, salt count) rows, sizing each group to at most ``1 / n_splits`` of all tokens.

    Regardless of corpus size, there are at most ``len(histogram) + n_splits`` groups.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    salts = [
        -(-length * count * n_splits // total_tokens)
        for length, count in histogram.items()
    ]
    return list(zip(histogram, accumulate(salts, initial=0), salts))


def _compute_group_offsets(salted: DataFrame) -> list[tuple[int, int]]:
    """Return each group's offset: the number of pieces of the same length in preceding groups."""
    offsets, running_counts = [], Counter()
    for group, length, count in sorted(
        salted.groupBy("group", "length").count().collect()
    ):
        offsets.append((group, running_counts[length]))
        running_counts[length] += count
    return offsets


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from ``split_into_pieces``. Reads ``pieces`` three times.

    Only counts are collected to the driver. The plan numbers the slots for each length, and the n-th piece
    of that length gets the n-th slot. Lengths can be heavily skewed, so pieces are numbered
    within the salted groups from ``split_lengths``.
    """
    spark = pieces.sparkSession
    histogram = dict(sorted(pieces.groupBy("length").count().collect()))
    n_splits = int(spark.conf.get("spark.sql.shuffle.partitions")) * _SPLITS_PER_TASK
    splits = _create_plan_df(
        spark, split_lengths(histogram, n_splits), "length", "first_group", "salts"
    )
    group = col("first_group") + pmod(xxhash64("doc_id", "piece"), "salts")
    salted = pieces.join(splits, "length").select(*pieces.columns, group.alias("group"))

    group_offsets = _create_plan_df(
        spark, _compute_group_offsets(salted), "group", "base"
    )
    slots = _create_plan_df(
        spark, _build_slots(plan_sequences(histogram, capacity)), *_SLOT_COLUMNS
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("group").orderBy("doc_id", "piece", "ids"))
        - 1
    )
    with_slots = (
        salted.withColumn("in_group", rank_in_group)
        .join(group_offsets, "group")
        .join(slots, "length")
    )
    with_slots = with_slots.selectExpr(
        "*", "base + in_group - first_rank AS slot"
    ).filter("slot >= 0 AND slot < n_slots")
    return with_slots.selectExpr(
        *pieces.columns,
        "first_sequence + slot div per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Return every document piece with its token ids and its position in a sequence of at most ``capacity`` tokens.

    A null or empty text is encoded as just the end token. Each row is packed as a separate document, even if
    its ``doc_id`` is null or duplicated. Empty input returns no rows.
    """
    with session_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        pieces = materialize(split_into_pieces(docs, vocabulary, capacity))
    return place_pieces(pieces, capacity)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
