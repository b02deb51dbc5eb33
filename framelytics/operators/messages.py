"""Build, parse and validate frame messages: JSON objects with an image, its camera and its send time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, struct, to_json, when

from framelytics.functions import Sql
from framelytics.functions.java import java_functions
from framelytics.functions.pictures import from_base64, measure_picture, to_base64
from framelytics.functions.times import as_utc, wall_clock_timestamp
from framelytics.operators.dimensions import lookup_source_id
from framelytics.schemas import MAX_NAME_LENGTH

# The message's JSON keys, the producer's default stream, and the fallback for messages without a stream.
MESSAGE_KEYS = ("frame_id", "filename", "timestamp", "stream", "image_b64")
DEFAULT_STREAM = "coco128-stream"
UNKNOWN_STREAM = "unknown"

UNUSABLE_FRAME_ID = f"(frame_id IS NULL OR length(frame_id) > {MAX_NAME_LENGTH})"

# A deterministic UUID derived from topic, partition and offset, so that a replay produces the same id.
_DERIVED_FRAME_ID = """regexp_replace(md5(concat_ws('/', topic, msg_partition, msg_offset)),
                                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '$1-$2-3$3-a$4-$5')"""


def build_frame_messages(
    images: DataFrame, stream_name: str = DEFAULT_STREAM
) -> DataFrame:
    """Replace ``content`` with ``payload``: a JSON message with a new id, or null where the content is null."""
    message = struct(
        expr("uuid()").alias("frame_id"),
        "filename",
        wall_clock_timestamp().cast("decimal(18, 6)").alias("timestamp"),
        lit(stream_name).alias("stream"),
        to_base64("content").alias("image_b64"),
    )
    payload = when(
        col("content").isNotNull(),
        to_json(message, {"ignoreNullFields": "false"}).cast("binary"),
    )
    return images.withColumn("payload", payload).drop("content")


def parse_frame_messages(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Parse each topic record's ``payload`` into typed columns. Malformed payloads never fail the job.

    ``is_object`` indicates whether the payload is a UTF-8 JSON object; if not, all its keys are treated
    as missing. Defaults apply only to missing keys, and a JSON null stays null:

    - ``frame_id``: a derived id. ``sent_frame_id`` is the value without that default.
    - ``stream_name``: 'unknown'. ``image_b64``: an empty string. ``filename``: no default.
    - ``detected_at``: ``now``, or the current time. ``sent_at`` is the value without that default.
      Both are null for a timestamp that is not a number of epoch seconds in the years 1 to 9999.
    """
    parser = java_functions(records.sparkSession, "FrameMessage")
    message = Column(parser.parse(expr("try_validate_utf8(string(payload))")._jc))
    default_time = (
        f"TIMESTAMP_LTZ '{as_utc(now).isoformat()}'" if now else "current_timestamp()"
    )
    # Wrap the parse in a generator so that downstream filters do not re-evaluate it.
    return records.select("*", explode(array(message)).alias("message")).selectExpr(
        *records.columns,
        "message IS NOT NULL AS is_object",
        "message.frame_id AS sent_frame_id",
        f"if(message.has_frame_id, message.frame_id, {_DERIVED_FRAME_ID}) AS frame_id",
        "message.filename",
        f"if(message.has_stream, message.stream, '{UNKNOWN_STREAM}') AS stream_name",
        "timestamp_micros(message.micros) AS sent_at",
        f"if(message.has_timestamp, timestamp_micros(message.micros), {default_time}) AS detected_at",
        "if(message.has_image_b64, message.image_b64, '') AS image_b64",
    )


def compute_image_stats(frames: DataFrame) -> DataFrame:
    """Add image size and mean colour to parsed messages, dropping those without a complete image."""
    with_stats = frames.withColumn("picture", measure_picture(from_base64("image_b64")))
    return with_stats.filter(col("picture").isNotNull()).select(
        *frames.columns, "picture.*"
    )


def rejection_reason(bad_image: Sql) -> Sql:
    """Return SQL for a parsed message's first rejection reason, or null if valid. Apply after the source lookup."""
    return f"""CASE WHEN NOT is_object THEN 'bad_json'
                    WHEN detected_at IS NULL THEN 'bad_timestamp'
                    WHEN {bad_image} THEN 'bad_image'
                    WHEN {UNUSABLE_FRAME_ID} THEN 'bad_frame_id'
                    WHEN ambiguous_source THEN 'ambiguous_source' END"""


def validate_frames(records: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to topic records without running a detector. It is null for valid records."""
    frames = parse_frame_messages(records).withColumn(
        "picture", measure_picture(from_base64("image_b64"))
    )
    reason = rejection_reason(bad_image="picture IS NULL")
    return lookup_source_id(frames, dim_source).selectExpr(
        *records.columns, f"{reason} AS reason"
    )
