"""Batch jobs that publish, validate and score images and frame messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, max_by, struct, when

from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    postprocess_boxes,
)
from framelytics.functions.pictures import from_base64, normalize_picture, draw_boxes
from framelytics.operators.detections import explode_detections
from framelytics.operators.detectors import Detector
from framelytics.operators.dimensions import resolve_class_names
from framelytics.operators.inference import detect_objects
from framelytics.operators.messages import (
    DEFAULT_STREAM,
    build_frame_messages,
    parse_frame_messages,
    validate_frames,
)
from framelytics.runtime import (
    materialize,
    materialized,
    numbered,
    ensure_image_parallelism,
)
from framelytics.sources.folders import IMAGE_PATTERN, filter_image_files
from framelytics.sources.tables import Table
from framelytics.sources.topics import MAX_MESSAGE_BYTES, Topic

_BOX_REPORT_COLUMNS = (
    "box_index",
    "cls",
    "class_name",
    "x1",
    "y1",
    "x2",
    "y2",
    "conf",
    "latency_ms",
)


def quarantine_invalid_rows(df: DataFrame, rejected: Table) -> DataFrame:
    """Append the rows with a non-null ``reason`` to ``rejected`` and return the valid rows."""
    rejected.append(df.filter(col("reason").isNotNull()))
    return df.filter(col("reason").isNull())


def publish_frames(
    files: DataFrame,
    topic: Topic,
    rejected: Table,
    stream_name: str = DEFAULT_STREAM,
    max_message_bytes: int = MAX_MESSAGE_BYTES,
    pattern: str = IMAGE_PATTERN,
) -> None:
    """Normalise each of the ``files`` that matches ``pattern``, and publish it as a frame message.

    Messages are materialised before publishing, so a retried task sends the same ids.
    """
    image_files = ensure_image_parallelism(filter_image_files(files, pattern))
    images = image_files.select(
        "filename", normalize_picture("content").alias("content")
    )
    payload_size = length("payload")
    reason = when(payload_size.isNull(), "bad_image").when(
        payload_size > max_message_bytes, "too_large"
    )
    with numbered(
        build_frame_messages(images, stream_name).withColumn("reason", reason)
    ) as (messages, count):
        topic.publish(quarantine_invalid_rows(messages, rejected), count)


def quarantine_frames(
    records: DataFrame, dim_source: DataFrame, rejected: Table
) -> DataFrame:
    """Quarantine the topic records that the consumer would reject, and return the valid ones."""
    validated = materialize(
        validate_frames(ensure_image_parallelism(records), dim_source)
    )
    return quarantine_invalid_rows(validated, rejected).drop("reason")


def republish_rejected(rejected: Table, topic: Topic, reasons: Sequence[str]) -> None:
    """Move the messages that were quarantined for ``reasons`` back to the topic, once the cause is fixed.

    Delivery is at-least-once: messages are published before removal, so a failure in between resends them on retry.
    """
    should_retry = col("reason").isin(list(reasons))

    def publish_and_remove(quarantined: DataFrame) -> DataFrame:
        topic.publish(quarantined.filter(should_retry))
        return quarantined.filter(~should_retry)

    rejected.rewrite(publish_and_remove)


def score_files(
    files: DataFrame,
    detector: Detector,
    vocabulary: DataFrame,
    rejected: Table,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pattern: str = IMAGE_PATTERN,
) -> DataFrame:
    """Return one row per box detected in the images among ``files``. Failed files are appended to ``rejected``."""
    scored = detect_objects(
        ensure_image_parallelism(filter_image_files(files, pattern)),
        detector,
        thresholds=thresholds,
    )
    boxes = explode_detections(
        quarantine_invalid_rows(materialize(scored.drop("content")), rejected)
    )
    return resolve_class_names(boxes, vocabulary).select(
        "filename", *_BOX_REPORT_COLUMNS
    )


def score_messages(
    records: DataFrame,
    detector: Detector,
    vocabulary: DataFrame,
    rejected: Table,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per box detected in the topic records' images. Failed records are appended to ``rejected``."""
    frames = parse_frame_messages(ensure_image_parallelism(records))
    scored = detect_objects(frames, detector, from_base64("image_b64"), thresholds)
    pruned = scored.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    ).drop("image_b64")
    boxes = explode_detections(quarantine_invalid_rows(materialize(pruned), rejected))
    return resolve_class_names(boxes, vocabulary).select(
        "msg_partition", "msg_offset", "frame_id", *_BOX_REPORT_COLUMNS
    )


def render_detections(
    files: DataFrame,
    calls: DataFrame,
    rendered: Table,
    rejected: Table,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Store each image as a PNG annotated with the final boxes of its latest successful call, for manual review.

    Previously rendered images are overwritten. Unreadable files are appended to ``rejected``.
    """
    latest = max_by(struct("call_id", "boxes"), struct("scored_at", "call_id")).alias(
        "latest"
    )
    latest_calls = (
        calls.filter("filename IS NOT NULL AND boxes IS NOT NULL")
        .groupBy("filename")
        .agg(latest)
    )
    images = (
        ensure_image_parallelism(files)
        .withColumnRenamed("file_path", "filename")
        .join(latest_calls, "filename")
    )
    annotated = (
        images.withColumn("boxes", expr(postprocess_boxes("latest.boxes", thresholds)))
        .withColumn("painted", draw_boxes("content", "boxes"))
        .selectExpr("filename", "latest.call_id", "size(boxes) AS n_boxes", "painted.*")
        .withColumn("reason", when(col("content").isNull(), "bad_image"))
    )
    with materialized(annotated) as results:
        rendered.upsert(quarantine_invalid_rows(results, rejected))
