"""Sliding-window detection counts per camera, as partial aggregates that can be merged in any order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from framelytics.functions.numbers import confidence_units, unrounded_mean_confidence
from framelytics.functions.times import to_micros
from framelytics.schemas import SLIDING_COUNTS

SLIDE = timedelta(minutes=5)
SLIDES_PER_WINDOW = 3


def window_sums(
    facts: DataFrame,
    slide: timedelta = SLIDE,
    slides_per_window: int = SLIDES_PER_WINDOW,
) -> DataFrame:
    """Compute partial sums per camera and window, pre-aggregating per slide before expanding into windows."""
    slide_duration, window_duration = (
        f"{to_micros(slide) * n_slides} microseconds"
        for n_slides in (1, slides_per_window)
    )
    return (
        facts.groupBy(
            "source_id",
            window("detected_at", slide_duration).start.alias("slide_start"),
        )
        .agg(
            count("*").alias("total"),
            F.sum(confidence_units()).alias("confidence_units"),
        )
        .withColumn("window", window("slide_start", window_duration, slide_duration))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .drop("window", "slide_start")
    )


def add_up_windows(sums: DataFrame) -> DataFrame:
    """Merge partial sums into one ``SLIDING_COUNTS`` row per window and camera."""
    return (
        sums.groupBy("window_start", "window_end", "source_id")
        .agg(
            F.sum("total").alias("total"),
            F.sum("confidence_units").alias("confidence_units"),
        )
        .withColumn(
            "avg_confidence", unrounded_mean_confidence("confidence_units", "total")
        )
        .select(*SLIDING_COUNTS.columns)
    )
