"""Image and frame message queries: publishing files to the topic and running object detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from framelytics.functions.pictures import measure_picture
from framelytics.jobs import end_to_end, frames
from framelytics.operators import ingestion, messages
from framelytics.operators.detectors import (
    BrightChannelDetector,
    Detector,
    OnnxDetector,
)
from framelytics.plans.snapshot import (
    AS_OF,
    read_table,
    read_tables,
    create_temp_table,
    create_temp_topic,
    create_temp_warehouse,
)
from framelytics.runtime import ensure_image_parallelism
from framelytics.schemas import (
    DIM_SOURCE,
    IMAGE_FILES,
    MODEL_CLASSES,
    MODEL_OUTPUTS,
    RAW_FRAMES,
    REJECTED_FILES,
    REJECTED_FRAMES,
    RENDERED_PICTURES,
)
from framelytics.sources.folders import filter_image_files
from framelytics.streaming.consumer import Consumer

DEFAULT_DETECTOR = BrightChannelDetector()

_MESSAGE_KEY = ("msg_partition", "msg_offset")
_IMAGE_STATS_COLUMNS = ("width", "height", "mean_red", "mean_green", "mean_blue")


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, size and checksum of each non-empty image file, without validating its content."""
    size_bytes = length("content").cast("bigint")
    files_df = filter_image_files(read_table(spark, data_dir, IMAGE_FILES)).filter(
        size_bytes > 0
    )
    return files_df.select(
        "filename",
        size_bytes.alias("size_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )


def publish_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the images to a new topic and read back each message's metadata and image statistics."""
    topic = create_temp_topic(spark)
    frames.publish_frames(
        read_table(spark, data_dir, IMAGE_FILES),
        topic,
        create_temp_table(spark, REJECTED_FILES),
    )
    published_df = messages.compute_image_stats(
        messages.parse_frame_messages(topic.messages.read())
    )
    return published_df.select(
        "filename", "frame_id", "stream_name", "sent_at", *_IMAGE_STATS_COLUMNS
    )


def parse_frame_messages(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Parse messages that are JSON objects into typed columns, with defaults for missing keys."""
    parsed_df = messages.parse_frame_messages(
        read_table(spark, data_dir, RAW_FRAMES), now
    )
    return parsed_df.filter("is_object").select(
        *_MESSAGE_KEY,
        "sent_frame_id",
        "frame_id",
        "filename",
        "stream_name",
        "detected_at",
        length("image_b64").cast("bigint").alias("image_chars"),
    )


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the consumer cannot store and return the quarantined records."""
    rejected_table = create_temp_table(spark, REJECTED_FRAMES)
    frames.quarantine_frames(
        *read_tables(spark, data_dir, RAW_FRAMES, DIM_SOURCE), rejected_table
    )
    return rejected_table.read().select(
        *_MESSAGE_KEY, "reason", length("payload").cast("bigint").alias("payload_bytes")
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions and mean colour of each message's image, to identify dark or blocked cameras."""
    parsed_df = messages.parse_frame_messages(
        ensure_image_parallelism(read_table(spark, data_dir, RAW_FRAMES))
    )
    return messages.compute_image_stats(parsed_df).select(
        *_MESSAGE_KEY, *_IMAGE_STATS_COLUMNS
    )


def topic_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic volume per partition and day, counting frames that arrive too late for the hourly rollup."""
    return ingestion.topic_lag(read_table(spark, data_dir, RAW_FRAMES))


def frozen_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cameras that repeatedly send an identical image."""
    return ingestion.frozen_cameras(read_table(spark, data_dir, RAW_FRAMES))


def detect_objects(
    spark: SparkSession, data_dir: str, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Run a detector on the image files and return the bounding boxes with inference latency."""
    files_df, model_classes_df = read_tables(
        spark, data_dir, IMAGE_FILES, MODEL_CLASSES
    )
    return frames.score_files(
        files_df, detector, model_classes_df, create_temp_table(spark, REJECTED_FILES)
    ).drop("box_index")


def detect_with_model_file(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Run the ONNX model at ``model_path`` on the topic's frames and return the bounding boxes."""
    raw_frames_df, model_classes_df = read_tables(
        spark, data_dir, RAW_FRAMES, MODEL_CLASSES
    )
    detector = OnnxDetector.from_file(spark, model_path)
    return frames.score_messages(
        raw_frames_df,
        detector,
        model_classes_df,
        create_temp_table(spark, REJECTED_FRAMES),
    )


def render_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the recorded final boxes on their images and return statistics for each stored image."""
    files_df, calls_df = read_tables(spark, data_dir, IMAGE_FILES, MODEL_OUTPUTS)
    rendered_table = create_temp_table(spark, RENDERED_PICTURES)
    frames.render_detections(
        files_df, calls_df, rendered_table, create_temp_table(spark, REJECTED_FILES)
    )
    image_stats_df = (
        rendered_table.read()
        .withColumn("picture", measure_picture("content"))
        .select("*", "picture.*")
    )
    return image_stats_df.select(
        "filename",
        "call_id",
        *_IMAGE_STATS_COLUMNS[:2],
        "n_boxes",
        "n_painted",
        *_IMAGE_STATS_COLUMNS[2:],
    )


def images_to_report(
    spark: SparkSession, data_dir: str, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Run the full pipeline on the image files with a new topic and warehouse, and return the class leaderboard."""
    files_df, model_classes_df = read_tables(
        spark, data_dir, IMAGE_FILES, MODEL_CLASSES
    )
    consumer = Consumer(
        create_temp_warehouse(spark, data_dir), detector, model_classes_df
    )
    return end_to_end.run_pipeline(files_df, create_temp_topic(spark), consumer)
