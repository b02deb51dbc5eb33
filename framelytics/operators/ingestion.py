"""Ingestion audits: topic lag, frozen cameras and late-arriving facts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    length,
    lit,
    md5,
)

from framelytics.functions.times import (
    HOUR,
    hour_start,
    timestamp_literal,
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
)
from framelytics.operators.messages import parse_frame_messages
from framelytics.operators.scans import max_before


def topic_lag(records: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Compute message volume and send-to-append lag per topic partition and day."""
    lag = col("lag")
    return (
        parse_frame_messages(records)
        .withColumn("lag", micros_between("sent_at", "appended_at"))
        .groupBy("msg_partition", utc_date("appended_at").alias("append_date"))
        .agg(
            count("*").alias("n_messages"),
            coalesce(F.sum(length("payload")), lit(0)).alias("payload_bytes"),
            count(lag).alias("n_timed"),
            count_if(lag > to_micros(late_after)).alias("n_late"),
            count_if(lag < 0).alias("n_early"),
            F.max(lag).alias("max_lag_micros"),
        )
    )


def frozen_cameras(records: DataFrame, min_frames: int = 3) -> DataFrame:
    """Find identical images sent by one camera at ``min_frames`` or more distinct timestamps in an hour.

    Sensor noise makes live frames differ, so identical images indicate a frozen camera. A resent frame
    keeps its timestamp and counts once. Images are compared by checksum to avoid shuffling them.
    """
    return (
        parse_frame_messages(records)
        .filter("stream_name IS NOT NULL AND sent_at IS NOT NULL AND image_b64 != ''")
        .groupBy(
            "stream_name",
            hour_start("sent_at").alias("hour_bucket"),
            md5("image_b64").alias("picture_md5"),
        )
        .agg(
            count_distinct("sent_at").alias("n_frames"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .filter(col("n_frames") >= min_frames)
    )


def late_fact_hours(
    facts: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Find the hours that need a backfill because facts arrived after the last roll-up covering them.

    Facts have no ingestion timestamp, but ids increase in write order. The latest ``detected_at`` among
    the ids up to and including a fact's own is therefore a lower bound on its ingestion time.
    """
    event_times = facts.filter(col("detected_at") <= timestamp_literal(now)).select(
        "detection_id", "detected_at"
    )
    return (
        max_before(event_times, ["detection_id"], "detected_at", "newest_before")
        .withColumn("stored_after", greatest("newest_before", "detected_at"))
        .withColumn("hour_bucket", hour_start("detected_at"))
        .groupBy("hour_bucket")
        .agg(
            count("*").alias("n_facts"),
            count_if(
                micros_between("hour_bucket", "stored_after")
                >= to_micros(HOUR + lookback)
            ).alias("n_late"),
            F.max(seconds_between("detected_at", "stored_after")).alias(
                "max_delay_seconds"
            ),
        )
        .filter("n_late > 0")
    )
