"""Monitoring checks for count anomalies, model drift and camera inactivity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    lit,
    pmod,
    sqrt,
    try_divide,
)

from framelytics.functions.numbers import confidence_units, unrounded_mean_confidence
from framelytics.functions.times import (
    HOUR,
    timestamp_literal,
    seconds_between,
    time_bucket,
)
from framelytics.operators.summary import hourly_class_summary
from framelytics.runtime import materialize


def hourly_count_anomalies(
    facts: DataFrame, dim_class: DataFrame, days: int = 7, min_z: float = 3.0
) -> DataFrame:
    """Return hourly class counts with a z-score above ``min_z``, relative to the same hour on previous days.

    Hours without facts count as 0, and the standard deviation is floored at 1. The first ``days`` days
    of history are excluded because their baseline is incomplete.
    """
    hourly = materialize(hourly_class_summary(facts, dim_class).drop("avg_confidence"))
    hour = time_bucket("hour_bucket", HOUR)
    baseline_window = (
        Window.partitionBy("class_name", pmod(hour, 24))
        .orderBy(hour)
        .rangeBetween(-24 * days, -24)
    )
    count = col("total_count").cast("double")
    total, sum_sq = (
        coalesce(F.sum(value).over(baseline_window), lit(0.0))
        for value in (count, count * count)
    )
    # Scaling by the number of days keeps all terms integral, so rounding cannot flag a z-score of exactly min_z.
    scaled_stddev = sqrt(greatest(days * sum_sq - total * total, lit(days**2)))
    first_hour = hourly.agg(F.min(hour)).scalar()
    return hourly.select(
        "hour_bucket",
        "class_name",
        "total_count",
        (total / days).alias("baseline_mean"),
        ((days * count - total) / scaled_stddev).alias("z_score"),
    ).filter((col("z_score") > min_z) & (hour >= first_hour + 24 * days))


def confidence_drift(facts: DataFrame, recent_from: datetime) -> DataFrame:
    """Compute each camera's Kolmogorov-Smirnov distance between confidences before and since ``recent_from``.

    The result is exact. It uses per-camera histograms, which four decimal places limit to 10,001 bins.
    """
    is_recent = col("detected_at") >= timestamp_literal(recent_from)
    camera_window = Window.partitionBy("source_id")
    cumulative_window = camera_window.orderBy("confidence").rowsBetween(
        Window.unboundedPreceding, 0
    )
    periods = ("baseline", "recent")
    baseline_cdf, recent_cdf = (
        try_divide(F.sum(name).over(cumulative_window), F.sum(name).over(camera_window))
        for name in periods
    )
    means = {
        name: unrounded_mean_confidence(
            F.sum(col(name) * confidence_units()), F.sum(name)
        )
        for name in periods
    }
    return (
        facts.filter(col("source_id").isNotNull())
        .groupBy("source_id", "confidence")
        .agg(
            count_if(~is_recent).alias("baseline"), count_if(is_recent).alias("recent")
        )
        .withColumn("distance", F.abs(baseline_cdf - recent_cdf))
        .filter(col("distance").isNotNull())
        .groupBy("source_id")
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in periods),
            *(mean.alias(f"mean_{name}") for name, mean in means.items()),
            F.max("distance").alias("ks_distance"),
        )
    )


def camera_gaps(
    facts: DataFrame,
    dim_source: DataFrame,
    now: datetime,
    longer_than: timedelta = HOUR,
) -> DataFrame:
    """Return the intervals in which a registered camera produced no detections.

    A gap still open at ``now`` has a null ``gap_end``; a camera with no detections also has a null
    ``gap_start``. A qualifying gap cannot fit inside a time bucket of length ``longer_than``, so the
    window only needs each bucket's first and last timestamp.
    """
    bucket_window = Window.partitionBy("source_id").orderBy("slot")
    gaps = (
        facts.filter(
            col("source_id").isNotNull()
            & (col("detected_at") <= timestamp_literal(now))
        )
        .groupBy("source_id", time_bucket("detected_at", longer_than).alias("slot"))
        .agg(
            F.min("detected_at").alias("first_seen"),
            F.max("detected_at").alias("gap_start"),
        )
        .withColumn("gap_end", lead("first_seen").over(bucket_window))
        .withColumn(
            "gap_seconds",
            seconds_between("gap_start", coalesce("gap_end", timestamp_literal(now))),
        )
    )
    return (
        dim_source.join(gaps, "source_id", "left")
        .filter(
            col("gap_start").isNull()
            | (col("gap_seconds") > longer_than.total_seconds())
        )
        .select("source_id", "gap_start", "stream_name", "gap_end", "gap_seconds")
    )
