"""Aggregate tables maintained by streaming queries. There is no watermark, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, count_if, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    postprocess_boxes,
)
from framelytics.operators.dimensions import join_classes
from framelytics.operators.summary import hourly_totals
from framelytics.operators.visits import SESSION_GAP, join_up_visits, slot_spans
from framelytics.operators.windows import (
    SLIDE,
    SLIDES_PER_WINDOW,
    add_up_windows,
    window_sums,
)
from framelytics.sources.tables import MicroBatch, Table
from framelytics.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

COMPACTION_INTERVAL = 100

# Kept low: these streams shuffle and store one row per group, not per event, and each partition writes files every batch.
_STATE_PARTITIONS = 4


def start_hourly_summary(
    facts: DataFrame,
    dim_class: Table,
    summary: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain a ``LIVE_SUMMARY`` table. The state store holds one small row per hour and class."""

    def write_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        summary.upsert(join_classes(updates_df, dim_class.read()), batch=batch)

    return start_foreach_batch(
        hourly_totals(facts), write_batch, checkpoint, trigger, _STATE_PARTITIONS
    )


def start_camera_status(
    calls: DataFrame,
    status: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain a ``CAMERA_STATUS`` table from a stream of model calls.

    The state store holds one row per camera, and non-maximum suppression runs only on its latest call.
    """
    latest_call = max_by(
        struct("detected_at", "frame_id", "latency_ms", "boxes"),
        struct("detected_at", "call_id"),
    )
    status_df = (
        calls.filter(col("stream_name").isNotNull())
        .groupBy("stream_name")
        .agg(
            count("*").alias("n_calls"),
            count_if(col("boxes").isNull()).alias("n_failed"),
            latest_call.alias("call"),
        )
        .select(
            "stream_name",
            "n_calls",
            "n_failed",
            col("call.detected_at").alias("last_seen"),
            col("call.frame_id").alias("last_frame_id"),
            col("call.latency_ms").alias("last_latency_ms"),
            array_size(expr(postprocess_boxes("call.boxes", thresholds))).alias(
                "last_detections"
            ),
        )
    )

    def write_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        status.upsert(updates_df, batch=batch)

    return start_foreach_batch(
        status_df, write_batch, checkpoint, trigger, _STATE_PARTITIONS
    )


def append_partial_aggregates(
    table: Table,
    df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch: MicroBatch,
    fold_every: int = COMPACTION_INTERVAL,
) -> None:
    """Append ``merge(df)`` at a cost independent of table size. Readers must merge again on read.

    Every ``fold_every`` writes, the partitions changed in that interval are compacted to bound read cost.
    """
    table.append(merge(df), batch=batch)
    if (version := table.version()) % fold_every == 0:
        table.rewrite(merge, table.changes_since(version - fold_every + 1).dates)


def start_sliding_counts(
    facts: DataFrame,
    counts: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    slide: timedelta = SLIDE,
    slides_per_window: int = SLIDES_PER_WINDOW,
) -> StreamingQuery:
    """Maintain a ``SLIDING_COUNTS`` table of detections per camera over sliding windows.

    Windows never close, so their sums are stored in the table to avoid unbounded streaming state.
    Apply ``add_up_windows`` when reading the table.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        append_partial_aggregates(
            counts,
            window_sums(batch_df, slide, slides_per_window),
            add_up_windows,
            batch,
        )

    return start_foreach_batch(
        facts.select("source_id", "detected_at", "confidence"),
        write_batch,
        checkpoint,
        trigger,
    )


def start_presence_sessions(
    facts: DataFrame,
    visits: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    max_pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain a ``DAILY_VISITS`` table from a stream of facts. Read it with ``presence_sessions``."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        append_partial_aggregates(
            visits,
            slot_spans(batch_df, max_pause),
            partial(join_up_visits, max_pause=max_pause),
            batch,
        )

    return start_foreach_batch(
        facts.select("source_id", "class_id", "detected_at", "confidence"),
        write_batch,
        checkpoint,
        trigger,
    )
