"""Streaming consumer that scores frame messages and writes detection facts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from framelytics.functions.boxes import DEFAULT_THRESHOLDS, Thresholds
from framelytics.functions.pictures import from_base64
from framelytics.functions.times import wall_clock_timestamp
from framelytics.operators.detections import (
    LATENCY_METRICS,
    RUN_NAME,
    explode_frames_outer,
    flatten_box_rows,
    explode_detections,
    to_facts,
)
from framelytics.operators.detectors import Detector, own_vocabulary
from framelytics.operators.dimensions import (
    has_unknown_class,
    known_class_ranges,
    lookup_source_id,
    resolve_class_names,
)
from framelytics.operators.inference import detect_objects, prepare_executors
from framelytics.operators.messages import parse_frame_messages, rejection_reason
from framelytics.runtime import (
    run_concurrently,
    materialize,
    numbered,
    ensure_image_parallelism,
)
from framelytics.schemas import RAW_FRAMES
from framelytics.sources.tables import MicroBatch, Table
from framelytics.sources.topics import MessageSource, StartingOffset
from framelytics.sources.warehouse import Warehouse
from framelytics.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

DEFAULT_EXPERIMENT = "frame-detection"

_MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "frame_id"]
_PARTITION_PROGRESS_AGGREGATES = {
    "first_offset": "min(msg_offset)",
    "last_offset": "max(msg_offset)",
    "n_messages": "count(*)",
    "n_rejected": "count(reason)",
    "rows_written": "sum(if(reason IS NULL, size(boxes), 0))",
}


@dataclass(frozen=True)
class Consumer:
    """Scores every message in a topic and writes one fact row per bounding box.

    Each frame is either written in full, with its model call in ``model_outputs``, or quarantined in
    ``rejected_frames`` with a reason. Each non-empty micro-batch appends a row to ``run_metrics`` under
    ``experiment_name``. Dimension tables are reloaded for each batch, so newly registered classes and
    cameras take effect immediately.

    ``vocabulary`` defaults to the detector's own class names. ``record_from`` is the minimum confidence
    of the candidate boxes logged with each call; raise it for models that emit thousands of candidates.
    ``now`` is the fallback timestamp for messages without one and defaults to processing time.
    ``on_stored`` is called with the batch number after the batch's rows become queryable and before
    the batch is committed.
    """

    warehouse: Warehouse
    detector: Detector
    vocabulary: DataFrame | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    now: datetime | None = None
    name: str = "consumer"
    on_stored: Callable[[int], None] | None = None
    experiment_name: str = DEFAULT_EXPERIMENT
    record_from: float = 0.0

    def start(
        self,
        topic: MessageSource,
        starting_offset: StartingOffset = "latest",
        trigger: str = DEFAULT_TRIGGER,
    ) -> StreamingQuery:
        """Start from ``starting_offset``, or resume from the checkpoint for this consumer's ``name``."""
        prepare_executors(self.warehouse.spark)
        checkpoint = self.warehouse.checkpoint(self.name)
        return start_foreach_batch(
            topic.subscribe(starting_offset, checkpoint),
            self.consume,
            checkpoint,
            trigger,
        )

    def consume(self, records: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch idempotently: a rerun only performs the writes that did not complete.

        The scored frames are materialized first, so inference runs once and facts, calls, rejects and
        metrics stay consistent even if an executor is lost between writes.
        """
        facts = self.warehouse.facts
        calls = self.warehouse.calls
        rejects = self.warehouse.rejected_frames
        metrics = self.warehouse.run_metrics
        if (
            all(table.holds(batch) for table in (facts, calls, rejects, metrics))
            or records.isEmpty()
        ):
            return
        scored = explode_frames_outer(
            self.score(records), "boxes", "boxes", "candidates"
        )
        numbering_conditions = {
            "fact_no": "box IS NOT NULL",
            "call_no": "leads AND reason IS NULL",
        }
        with numbered(scored, self.warehouse.spark, **numbering_conditions) as (
            numbered_df,
            n_facts,
            n_calls,
        ):
            frames = numbered_df.filter("leads")
            boxes = flatten_box_rows(numbered_df)
            run_concurrently(
                frames.sparkSession,
                lambda: facts.append(
                    facts.with_new_ids(self._facts(boxes), n_facts, "fact_no"),
                    batch=batch,
                ),
                lambda: calls.append(
                    calls.with_new_ids(self._calls(frames, batch), n_calls, "call_no"),
                    batch=batch,
                ),
                lambda: rejects.append(
                    frames.filter("reason IS NOT NULL").hint("rebalance"), batch=batch
                ),
                lambda: metrics.append(self._metrics(frames, batch), batch=batch),
            )
        if self.on_stored:
            self.on_stored(batch.number)

    def retry_rejected(self) -> None:
        """Reprocess quarantined messages, removing those that now succeed and deduplicating the rest.

        Facts and calls are written only if missing, and before their messages are removed from
        quarantine, so a retry can safely be interrupted at any point and rerun.
        """
        facts = self.warehouse.facts
        calls = self.warehouse.calls
        rejects = self.warehouse.rejected_frames
        batch = MicroBatch(f"{self.name}-retry", rejects.version())

        def exclude_existing(table: Table, frames: DataFrame) -> DataFrame:
            offset_range = frames.agg(F.min("msg_offset"), F.max("msg_offset")).first()
            return frames.join(
                table.read().filter(col("msg_offset").between(*offset_range)),
                _MESSAGE_COLUMNS,
                "left_anti",
            )

        def reprocess(quarantined: DataFrame) -> DataFrame:
            records = quarantined.select(*RAW_FRAMES.columns).dropDuplicates(
                ["topic", "msg_partition", "msg_offset"]
            )
            frames = materialize(self.score(records))
            boxes = explode_detections(
                exclude_existing(facts, frames).filter("reason IS NULL")
            )
            run_concurrently(
                frames.sparkSession,
                lambda: facts.append(self._facts(boxes), assign_ids=True),
                lambda: calls.append(
                    self._calls(exclude_existing(calls, frames), batch), assign_ids=True
                ),
            )
            return frames.filter("reason IS NOT NULL")

        rejects.rewrite(reprocess)

    def score(self, records: DataFrame) -> DataFrame:
        """Return one row per message with its final boxes or, if rejected, its ``reason`` and payload."""
        frames = parse_frame_messages(ensure_image_parallelism(records), self.now)
        scored = detect_objects(
            frames,
            self.detector,
            from_base64("image_b64"),
            self.thresholds,
            self.record_from,
        )
        scored = scored.drop("image_b64").withColumn(
            "scored_at", wall_clock_timestamp()
        )
        message_error_expr = rejection_reason(bad_image="reason = 'bad_image'")
        model_error_expr = f"if({has_unknown_class('boxes', self._known_classes)}, 'unknown_class', reason)"
        return (
            lookup_source_id(scored, self.warehouse.dim_source.read())
            .withColumn(
                "reason", expr(f"coalesce({message_error_expr}, {model_error_expr})")
            )
            .withColumn("payload", expr("if(reason IS NULL, NULL, payload)"))
        )

    @cached_property
    def _vocabulary(self) -> DataFrame:
        return (
            own_vocabulary(self.warehouse.spark, self.detector)
            if self.vocabulary is None
            else self.vocabulary
        )

    @cached_property
    def _known_classes(self) -> list[range]:
        return known_class_ranges(self._vocabulary)

    def _facts(self, boxes: DataFrame) -> DataFrame:
        return to_facts(boxes, self._vocabulary, self.warehouse.dim_class.read())

    def _calls(self, frames: DataFrame, batch: MicroBatch) -> DataFrame:
        accepted = frames.filter("reason IS NULL")
        sorted_names = sort_array(
            collect_set(struct("cls", "box_index", "class_name"))
        )["class_name"].alias("names")
        class_names = (
            resolve_class_names(explode_detections(accepted), self._vocabulary)
            .groupBy(*_MESSAGE_COLUMNS)
            .agg(sorted_names)
        )
        return accepted.join(class_names, _MESSAGE_COLUMNS, "left").withColumns(
            {
                "consumer_id": lit(batch.stream_id),
                "batch_id": lit(batch.number),
                "model_name": lit(self.detector.name),
                "boxes": col("candidates"),
                "class_names": coalesce("names", array()),
            }
        )

    def _metrics(self, frames: DataFrame, batch: MicroBatch) -> DataFrame:
        partition_metrics = frames.groupBy("msg_partition").agg(
            *(
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _PARTITION_PROGRESS_AGGREGATES.items()
            ),
            expr("sum(if(reason IS NULL, latency_ms, NULL)) AS total_ms"),
            expr("max(appended_at) AS newest_message_at"),
        )
        totals = partition_metrics.selectExpr(
            "max(newest_message_at) AS newest_message_at",
            "sum(n_messages) AS n_messages",
            "sum(n_messages - n_rejected) AS frames_timed",
            "sum(rows_written) AS rows_written",
            "sum(total_ms) AS total_ms",
            f"sort_array(collect_list(struct(msg_partition, {', '.join(_PARTITION_PROGRESS_AGGREGATES)}))) AS partitions",
        )
        run_metadata = {
            "consumer_id": batch.stream_id,
            "batch_id": batch.number,
            "experiment_name": self.experiment_name,
            "model_name": self.detector.name,
            "confidence_threshold": self.thresholds.confidence,
            "iou_threshold": self.thresholds.iou,
        }
        batch_metrics = totals.withColumns(
            {name: lit(value) for name, value in run_metadata.items()}
        )
        return batch_metrics.selectExpr(
            "*", "frames_timed AS frames_scored", RUN_NAME, *LATENCY_METRICS
        )


def get_consumed_offsets(run_metrics: DataFrame) -> DataFrame:
    """Return the consumed offset range and the message, reject and written row counts per topic partition."""
    return (
        run_metrics.select(inline("partitions"))
        .groupBy("msg_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *(
                F.sum(name).alias(name)
                for name in ("n_messages", "n_rejected", "rows_written")
            ),
        )
    )
