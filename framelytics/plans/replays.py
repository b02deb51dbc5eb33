"""The streaming jobs, run on a snapshot's recorded traffic. Each returns the table that its job kept."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from framelytics.functions.times import DAY, time_bucket, utc_date
from framelytics.jobs.maintenance import deduplicate_sources
from framelytics.operators.visits import presence_sessions
from framelytics.operators.windows import add_up_windows
from framelytics.plans.frames import DEFAULT_DETECTOR
from framelytics.plans.snapshot import (
    AS_OF,
    LAST_DAY,
    LAST_WEEK,
    split_at_timestamp,
    read_table,
    temp_checkpoint_path,
    create_temp_table,
    create_temp_topic,
    create_temp_warehouse,
)
from framelytics.runtime import run_concurrently
from framelytics.schemas import (
    CAMERA_STATUS,
    DAILY_VISITS,
    DETECTION_EVENTS,
    DIM_CLASS,
    DIM_SOURCE,
    FACT_COLUMNS,
    IMAGE_FILES,
    LIVE_SUMMARY,
    MODEL_CLASSES,
    MODEL_OUTPUTS,
    RAW_FRAMES,
    SCORED_FRAMES,
    SCORED_PICTURES,
    SLIDING_COUNTS,
    UNIDENTIFIED_FRAMES,
    UNIQUE_FRAMES,
    UNSCORED_FRAMES,
)
from framelytics.streaming import aggregates, pictures, unique, unscored
from framelytics.streaming.batches import AVAILABLE_NOW
from framelytics.streaming.consumer import Consumer, get_consumed_offsets
from framelytics.streaming.replay import NO_DELAY, Recording, replay

MICRO_BATCHES = 3


class PlannedStop(Exception):
    """Ends a consumer in the middle of a micro-batch, to rehearse its recovery."""


def _build_message_recording(spark: SparkSession, data_dir: str) -> Recording:
    return Recording.in_order(
        read_table(spark, data_dir, RAW_FRAMES), "appended_at", MICRO_BATCHES
    )


def _build_fact_recording(spark: SparkSession, data_dir: str, *keys: str) -> Recording:
    """The time, confidence and ``keys`` of all facts, in the order in which they were stored."""
    facts = read_table(spark, data_dir, DETECTION_EVENTS)
    return Recording.in_order(
        facts, "detection_id", MICRO_BATCHES, "detected_at", "confidence", *keys
    )


def _create_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    """A consumer whose warehouse has the snapshot's dimensions and no facts."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_CLASS, DIM_SOURCE)
    return Consumer(
        warehouse,
        DEFAULT_DETECTOR,
        read_table(spark, data_dir, MODEL_CLASSES),
        now=AS_OF,
    )


def stream_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that the consumer stores for the recorded messages."""
    consumer = _create_consumer(spark, data_dir)
    messages = _build_message_recording(spark, data_dir)
    replay(consumer.start(messages, "earliest", NO_DELAY), messages)
    return consumer.warehouse.facts.read().select(
        "msg_partition", "msg_offset", "cls", *FACT_COLUMNS
    )


def stream_detections_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = LAST_DAY
) -> DataFrame:
    """A recovery drill: the facts per message after the consumer failed in mid-batch and was restarted.

    It fails once it has stored the messages before ``stop_at``, but not yet its progress. The other
    messages arrive while it is down. A last start finds nothing left to do.
    """
    consumer = _create_consumer(spark, data_dir)
    topic = create_temp_topic(spark)
    earlier, later = split_at_timestamp(
        read_table(spark, data_dir, RAW_FRAMES), "appended_at", stop_at
    )

    def stop(batch_number: int) -> None:
        raise PlannedStop(f"after the facts of batch {batch_number}")

    topic.messages.append(earlier)
    try:
        replace(consumer, on_stored=stop).start(
            topic, "earliest", AVAILABLE_NOW
        ).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
    topic.messages.append(later)
    consumer.start(topic, "earliest", AVAILABLE_NOW).awaitTermination()
    consumer.start(topic, "earliest", AVAILABLE_NOW).awaitTermination()
    per_message = consumer.warehouse.facts.read().groupBy("msg_partition", "msg_offset")
    return per_message.agg(
        count("*").alias("n_detections"), F.sum("confidence").alias("confidence_sum")
    )


def stream_detections_from_latest(
    spark: SparkSession, data_dir: str, start_at: datetime = LAST_DAY
) -> DataFrame:
    """What a consumer handles, per partition, if it first starts at ``start_at`` and skips the backlog."""
    consumer = _create_consumer(spark, data_dir)
    topic = create_temp_topic(spark)
    backlog, later = split_at_timestamp(
        read_table(spark, data_dir, RAW_FRAMES), "appended_at", start_at
    )
    topic.messages.append(backlog)
    query = consumer.start(topic, "latest", NO_DELAY)
    try:
        topic.messages.append(later)
        query.processAllAvailable()
    finally:
        query.stop()
    return get_consumed_offsets(consumer.warehouse.run_metrics.read())


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's metrics when each day's messages form one micro-batch and an idle one follows."""
    consumer = _create_consumer(spark, data_dir)
    days = Recording(
        read_table(spark, data_dir, RAW_FRAMES), time_bucket("appended_at", DAY)
    )
    days.add_idle_part()
    replay(consumer.start(days, "earliest", NO_DELAY), days)
    return consumer.warehouse.run_metrics.read().select(
        utc_date("newest_message_at").alias("batch_date"),
        "batch_id",
        "run_name",
        "n_messages",
        "frames_scored",
        "rows_written",
        "avg_latency_ms",
        "model_name",
        "confidence_threshold",
    )


def stream_frame_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model call that the consumer records, across a restart, with a detector that names its own classes."""
    names = tuple(
        name for _, name in sorted(read_table(spark, data_dir, MODEL_CLASSES).collect())
    )
    warehouse = create_temp_warehouse(spark, data_dir, DIM_CLASS, DIM_SOURCE)
    messages = _build_message_recording(spark, data_dir)
    consumer = Consumer(
        warehouse, replace(DEFAULT_DETECTOR, class_names=names), now=AS_OF
    )
    messages.play_next()
    consumer.start(messages, "earliest", AVAILABLE_NOW).awaitTermination()
    replay(consumer.start(messages, "earliest", NO_DELAY), messages)
    runs = warehouse.run_metrics.read().select(
        "consumer_id", "batch_id", "experiment_name"
    )
    calls = warehouse.calls.read().join(runs, ["consumer_id", "batch_id"], "left")
    return calls.selectExpr(
        *(
            "msg_partition",
            "msg_offset",
            "batch_id",
            "frame_id",
            "filename",
            "stream_name",
            "detected_at",
        ),
        "bigint(size(boxes)) AS n_candidates",
        "bigint(size(class_names)) AS n_detections",
        "array_join(class_names, '|') AS class_names",
        "latency_ms",
        "experiment_name",
    )


def retry_rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """What becomes of each message if the quarantine is retried once no stream is registered twice any more."""
    consumer = _create_consumer(spark, data_dir)
    messages = _build_message_recording(spark, data_dir)
    warehouse = consumer.warehouse
    key = ["msg_partition", "msg_offset"]
    replay(consumer.start(messages, "earliest", NO_DELAY), messages)
    first = warehouse.rejected_frames.read().selectExpr(*key, "reason AS first_reason")
    deduplicate_sources(warehouse)
    consumer.retry_rejected()
    final = warehouse.rejected_frames.read().selectExpr(*key, "reason AS final_reason")
    per_message = warehouse.facts.read().groupBy(*key)
    stored = per_message.agg(
        count("*").alias("n_detections"),
        *(F.min(name).alias(name) for name in ("source_id", "detected_at")),
        F.sum("confidence").alias("confidence_sum"),
    )
    sent = read_table(spark, data_dir, RAW_FRAMES).select(*key)
    return (
        sent.join(first, key, "left")
        .join(final, key, "left")
        .join(stored, key, "left")
        .fillna(0, ["n_detections"])
    )


def stream_image_folder(
    spark: SparkSession, data_dir: str, restart_at: datetime = LAST_WEEK
) -> DataFrame:
    """The result for each picture file, from a watcher that is restarted at ``restart_at``."""
    inbox = create_temp_table(spark, IMAGE_FILES)
    results = create_temp_table(spark, SCORED_PICTURES)
    checkpoint = temp_checkpoint_path(spark)
    for files in split_at_timestamp(
        read_table(spark, data_dir, IMAGE_FILES), "modified_at", restart_at
    ):
        inbox.append(files)
        watcher = pictures.start_picture_scoring(
            inbox.stream(), DEFAULT_DETECTOR, results, checkpoint, AVAILABLE_NOW
        )
        watcher.awaitTermination()
    return results.read().select(
        "filename", "status", "width", "height", "n_detections", "max_conf"
    )


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly per-class summary, kept current from the stream of facts."""
    facts = _build_fact_recording(spark, data_dir, "class_id")
    summary = create_temp_table(spark, LIVE_SUMMARY)
    dim_class = create_temp_warehouse(spark, data_dir, DIM_CLASS).dim_class
    checkpoint = temp_checkpoint_path(spark)
    replay(
        aggregates.start_hourly_summary(
            facts.stream(), dim_class, summary, checkpoint, NO_DELAY
        ),
        facts,
    )
    return summary.read().select(*summary.spec.columns)


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per camera over 15 minutes, moving every 5 minutes."""
    facts = _build_fact_recording(spark, data_dir, "source_id")
    counts = create_temp_table(spark, SLIDING_COUNTS)
    replay(
        aggregates.start_sliding_counts(
            facts.stream(), counts, temp_checkpoint_path(spark), NO_DELAY
        ),
        facts,
    )
    return add_up_windows(counts.read()).select(
        "window_start", "source_id", "window_end", "total", "avg_confidence"
    )


def stream_presence_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbroken periods during which a camera sees a class."""
    facts = _build_fact_recording(spark, data_dir, "source_id", "class_id")
    visits = create_temp_table(spark, DAILY_VISITS)
    replay(
        aggregates.start_presence_sessions(
            facts.stream(), visits, temp_checkpoint_path(spark), NO_DELAY
        ),
        facts,
    )
    return presence_sessions(visits.read())


def stream_camera_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's newest frame and its running counts of calls and failures."""
    calls = Recording.in_order(
        read_table(spark, data_dir, MODEL_OUTPUTS), "scored_at", MICRO_BATCHES
    )
    status = create_temp_table(spark, CAMERA_STATUS)
    replay(
        aggregates.start_camera_status(
            calls.stream(), status, temp_checkpoint_path(spark), NO_DELAY
        ),
        calls,
    )
    return status.read()


def stream_unique_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first message of each frame id."""
    messages = _build_message_recording(spark, data_dir)
    checkpoint = temp_checkpoint_path(spark)
    firsts = create_temp_table(spark, UNIQUE_FRAMES)
    unidentified = create_temp_table(spark, UNIDENTIFIED_FRAMES)
    replay(
        unique.start_unique_frames(
            messages.stream(), firsts, unidentified, checkpoint, NO_DELAY
        ),
        messages,
    )
    return firsts.read().select(
        "frame_id", "msg_partition", "msg_offset", "appended_at", "stream_name"
    )


def stream_unscored_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published frames that no model scored within ten minutes."""
    successes = unscored.get_successful_calls(
        read_table(spark, data_dir, MODEL_OUTPUTS)
    )
    recordings = run_concurrently(
        spark,
        lambda: _build_message_recording(spark, data_dir),
        lambda: Recording.in_order(successes, "scored_at", MICRO_BATCHES),
    )
    streams = [recording.stream() for recording in recordings]
    waiting = create_temp_table(spark, UNSCORED_FRAMES)
    scored = create_temp_table(spark, SCORED_FRAMES)
    replay(
        unscored.start_unscored_frames(
            *streams, waiting, scored, temp_checkpoint_path(spark), NO_DELAY
        ),
        *recordings,
    )
    return waiting.read().select(*waiting.spec.columns)
