"""Forecast hourly detections per class for the next week using daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    weekday,
    when,
)

from framelytics.functions.times import (
    HOUR,
    hour_of_day,
    timestamp_literal,
    to_micros,
    time_bucket,
    utc_date,
)
from framelytics.operators.summary import hourly_class_summary
from framelytics.runtime import materialize

_HOURS_PER_WEEK = 168
_SATURDAY = 5
# Detections come in bursts, so a class needs about this many before its own seasonality outweighs the pooled prior.
_PRIOR_DETECTIONS = 2_000


def _seasonal_factor(season: Column) -> Column:
    """Return the ratio of a class's seasonal rate to its overall rate, shrunk towards the ratio across all classes."""
    observed = F.sum("past_count")
    expected = F.sum(col("level") * col("past_hours"))
    class_window = Window.partitionBy("class_name", season)
    pooled_window = Window.partitionBy(season)
    pooled_factor = coalesce(
        try_divide(observed.over(pooled_window), expected.over(pooled_window)), lit(1.0)
    )
    return (observed.over(class_window) + _PRIOR_DETECTIONS * pooled_factor) / (
        expected.over(class_window) + _PRIOR_DETECTIONS
    )


def forecast_hourly_counts(
    facts: DataFrame, dim_class: DataFrame, start: datetime, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual counts for the 168 hours from ``start``, for each class seen before that hour.

    A forecast is the class's mean hourly count since the week it first appeared, multiplied by an
    hour-of-day factor and a weekday/weekend factor. All hours before ``start`` contribute, with weights
    that halve every ``half_life_weeks``. Later facts do not affect the forecast.
    """
    origin = time_bucket(timestamp_literal(start), HOUR)
    hourly = materialize(
        hourly_class_summary(facts, dim_class).select(
            "class_name",
            (time_bucket("hour_bucket", HOUR) - origin).alias("ahead"),
            "total_count",
        )
    )
    hours_ahead, step = col("ahead"), col("step")
    in_history = hours_ahead < 0
    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = floor((-1 - hours_ahead) / _HOURS_PER_WEEK)
    first_hour = coalesce(
        hourly.filter(in_history).agg(F.min(hours_ahead)).scalar(), lit(0)
    )
    forecast_hours = (
        hourly.filter(hours_ahead < 0)
        .select("class_name")
        .distinct()
        .withColumn("ahead", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
    )

    def sum_counts(condition: Column, weight: Column | int = 1) -> Column:
        return coalesce(F.sum(when(condition, col("total_count") * weight)), lit(0))

    class_window = Window.partitionBy("class_name")
    mean_count = try_divide(
        F.sum("past_count").over(class_window), F.sum("past_hours").over(class_window)
    )
    is_weekend = weekday(utc_date("hour_bucket")) >= _SATURDAY
    return (
        hourly.unionByName(forecast_hours, allowMissingColumns=True)
        .groupBy("class_name", pmod(hours_ahead, _HOURS_PER_WEEK).alias("step"))
        .agg(
            sum_counts(in_history, F.pow(lit(decay), weeks_ago)).alias("past_count"),
            F.max(weeks_ago + 1).alias("weeks_known"),
            sum_counts(hours_ahead.between(0, _HOURS_PER_WEEK - 1)).alias(
                "actual_count"
            ),
            bool_or(col("total_count").isNull()).alias("is_forecast"),
        )
        .filter("is_forecast")
        .withColumn("hour_bucket", timestamp_micros((origin + step) * to_micros(HOUR)))
        .withColumn("weeks_known", F.max("weeks_known").over(class_window))
        .withColumn(
            "past_weeks",
            least("weeks_known", floor((step - first_hour) / _HOURS_PER_WEEK)),
        )
        .withColumn("past_hours", (1 - F.pow(lit(decay), "past_weeks")) / (1 - decay))
        .withColumn("level", coalesce(mean_count, lit(0.0)))
        .withColumn(
            "forecast_count",
            col("level")
            * _seasonal_factor(hour_of_day("hour_bucket"))
            * _seasonal_factor(is_weekend),
        )
        .select("class_name", "hour_bucket", "actual_count", "forecast_count")
    )
