"""Presence sessions: continuous periods in which a camera detects a class.

A late-arriving fact may extend or merge any earlier session, which rules out watermarked session
windows. Sessions are stored in a table instead, split at midnight so that a batch touches only its
own dates, and ``presence_sessions`` merges them across days at read time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from framelytics.functions.times import (
    DAY,
    to_micros,
    micros_between,
    micros_into_bucket,
    time_bucket,
    utc_date,
)
from framelytics.schemas import DAILY_VISITS

SESSION_GAP = timedelta(seconds=30)

_SESSION_KEY = ("source_id", "class_id")


def _aggregate_sessions(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_detections").alias("n_detections"),
        F.max("max_confidence").alias("max_confidence"),
    ).select(*DAILY_VISITS.columns)


def _merge_sessions(
    spans: DataFrame, max_pause: timedelta, partition_col: Column
) -> DataFrame:
    """Merge spans at most ``max_pause`` apart, per camera, class and ``partition_col`` value."""
    window_spec = Window.partitionBy(*_SESSION_KEY, "within").orderBy("first_seen")
    prev_max_end = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        micros_between(prev_max_end, "first_seen") > to_micros(max_pause), lit(True)
    )
    return _aggregate_sessions(
        spans.withColumn("within", partition_col)
        .withColumn("opened_at", when(is_session_start, col("first_seen")))
        .withColumn("visit", F.max("opened_at").over(window_spec))
        .groupBy(*_SESSION_KEY, "within", "visit")
    )


def slot_spans(facts: DataFrame, max_pause: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate facts into one span per camera, class, date and ``max_pause`` time bucket.

    Facts in the same group always belong to one session. This bounds the rows per key and day by
    the number of buckets, regardless of the camera's volume.
    """
    point_spans_df = facts.dropna(subset=_SESSION_KEY).select(
        *_SESSION_KEY,
        col("detected_at").alias("first_seen"),
        col("detected_at").alias("last_seen"),
        lit(1).alias("n_detections"),
        col("confidence").alias("max_confidence"),
    )
    return _aggregate_sessions(
        point_spans_df.groupBy(
            *_SESSION_KEY, utc_date("first_seen"), time_bucket("first_seen", max_pause)
        )
    )


def join_up_visits(spans: DataFrame, max_pause: timedelta = SESSION_GAP) -> DataFrame:
    """Merge possibly overlapping spans into sessions within each UTC day."""
    return _merge_sessions(spans, max_pause, utc_date("first_seen"))


def presence_sessions(
    daily_sessions_df: DataFrame, max_pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Return full sessions, including open ones. Only sessions near midnight are merged across days."""
    sessions_df = join_up_visits(daily_sessions_df, max_pause)
    gap_micros = to_micros(max_pause)
    near_midnight = (micros_into_bucket("first_seen", DAY) <= gap_micros) | (
        micros_into_bucket("last_seen", DAY) >= to_micros(DAY) - gap_micros
    )
    return sessions_df.filter(~near_midnight).unionByName(
        _merge_sessions(sessions_df.filter(near_midnight), max_pause, lit(0))
    )
