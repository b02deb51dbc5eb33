"""Build, refresh, reconcile and query the hourly per-class summary."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, row_number, when

from framelytics.functions.numbers import confidence_units, mean_confidence
from framelytics.functions.times import (
    HOUR,
    as_utc,
    hour_of_day,
    hour_start,
    in_period,
    timestamp_literal,
    utc_date,
)
from framelytics.operators.dimensions import join_classes

SUMMARY_KEY = ("hour_bucket", "class_name")


def hourly_totals(facts: DataFrame) -> DataFrame:
    """Compute the count and exact mean confidence per ``hour_bucket`` and ``class_id``. Supports streaming input."""
    return (
        facts.filter(col("class_id").isNotNull())
        .groupBy(hour_start("detected_at").alias("hour_bucket"), "class_id")
        .agg(
            count("*").alias("total_count"),
            mean_confidence(F.sum(confidence_units()), count("confidence")).alias(
                "avg_confidence"
            ),
        )
    )


def hourly_class_summary(facts: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Compute the detection count and mean confidence per UTC hour and registered class, across all cameras."""
    return join_classes(hourly_totals(facts), dim_class).select(
        *SUMMARY_KEY, "total_count", "avg_confidence"
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Rank each hour's classes by descending count as ``place``, and sort by hour and rank."""
    rank_window = Window.partitionBy("hour_bucket").orderBy(
        desc("total_count"), "class_name"
    )
    return summary.withColumn("place", row_number().over(rank_window)).orderBy(
        "hour_bucket", "place"
    )


def refresh_cutoff(
    now: datetime, lookback: timedelta = HOUR, aligned: bool = True
) -> datetime:
    """Return the timestamp from which a refresh recomputes the summary.

    An aligned cutoff is truncated to the hour, which makes the refresh idempotent. An unaligned cutoff
    falls mid-hour: that hour's existing rows are retained, and every refresh appends partial aggregates.
    """
    cutoff = as_utc(now) - lookback
    return cutoff.replace(minute=0, second=0, microsecond=0) if aligned else cutoff


def refresh_summary(
    summary: DataFrame,
    facts: DataFrame,
    dim_class: DataFrame,
    now: datetime,
    start: datetime,
    end: datetime | None = None,
) -> DataFrame:
    """Return the summary with its rows from ``start`` to ``end`` recomputed. New rows have no id yet."""
    recomputed = hourly_class_summary(
        facts.filter(in_period("detected_at", start, end)), dim_class
    )
    unchanged = summary.filter(~in_period("hour_bucket", start, end))
    return unchanged.unionByName(
        recomputed.withColumn("computed_at", timestamp_literal(now)),
        allowMissingColumns=True,
    )


def reconcile_summary(
    summary: DataFrame, facts: DataFrame, dim_class: DataFrame
) -> DataFrame:
    """Compare each hour and class of the stored summary with the facts.

    ``status`` is 'missing', 'no_facts', 'repeated', 'stale' or 'ok', whichever applies first.
    """
    count_cols = ("fact_count", "summary_rows", "summary_count")
    expected = hourly_class_summary(facts, dim_class).select(
        *SUMMARY_KEY, col("total_count").alias("fact_count")
    )
    stored = summary.select(
        *SUMMARY_KEY,
        lit(1).alias("summary_rows"),
        col("total_count").alias("summary_count"),
    )
    status = (
        when(col("summary_rows") == 0, "missing")
        .when(col("fact_count") == 0, "no_facts")
        .when(col("summary_rows") > 1, "repeated")
        .when(col("summary_count") != col("fact_count"), "stale")
        .otherwise("ok")
    )
    return (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEY)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
        .withColumn("status", status)
    )


def count_in_range(
    summary: DataFrame, class_name: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a single row with a class's ``total`` over the hour buckets that begin in ``[start, end)``."""
    matching = summary.filter(
        (col("class_name") == class_name) & in_period("hour_bucket", start, end)
    )
    return matching.agg(coalesce(F.sum("total_count"), lit(0)).alias("total"))


def daily_count_in_range(
    summary: DataFrame, class_name: str, first_hour: int, end_hour: int
) -> DataFrame:
    """Return a class's ``total`` over the hours ``[first_hour, end_hour)`` for each date in the summary."""
    hour = hour_of_day("hour_bucket")
    matches = (
        (col("class_name") == class_name) & (hour >= first_hour) & (hour < end_hour)
    )
    return summary.groupBy(utc_date("hour_bucket").alias("summary_date")).agg(
        coalesce(F.sum(when(matches, col("total_count"))), lit(0)).alias("total")
    )
