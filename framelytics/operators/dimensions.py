"""Dimension lookups and the time dimension.

These joins use no broadcast hints. Spark broadcasts a dimension after checking its size against
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits the skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    expr,
    month,
    unix_micros,
    year,
)

from framelytics.functions import Sql
from framelytics.functions.times import hour_of_day, utc_date, weekday_name

UNREGISTERED_NAMES = (
    "if(class_id IS NULL, class_name, NULL) AS unregistered_class",
    "if(source_id IS NULL, stream_name, NULL) AS unregistered_stream",
)


def known_class_ranges(vocabulary: DataFrame) -> list[range]:
    """Collapse a vocabulary of any size into contiguous index ranges. A model's own indexes form one range."""
    endpoints = "inline(array(struct(cls, true AS opens), struct(cls + 1 AS cls, false AS opens)))"
    by_index = vocabulary.filter("cls IS NOT NULL").selectExpr(endpoints).groupBy("cls")
    bounds = sorted(
        cls
        for cls, _ in by_index.agg(expr("min(opens) = max(opens) AS edge"))
        .filter("edge")
        .collect()
    )
    return [
        range(start, stop)
        for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    ]


def has_unknown_class(boxes: Sql, known_ranges: list[range]) -> Sql:
    is_known = (
        " OR ".join(
            f"(it.cls >= {r.start} AND it.cls < {r.stop})" for r in known_ranges
        )
        or "false"
    )
    return f"exists({boxes}, it -> NOT ({is_known}))"


def resolve_class_names(boxes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Look up ``class_name`` by the model's class index ``cls``; null if it is not in the vocabulary."""
    return boxes.join(vocabulary.select("cls", "class_name"), "cls", "left")


def lookup_class_id(detections: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Look up ``class_id`` by exact match on ``class_name``. Rows with an unregistered class are kept."""
    return detections.join(
        dim_class.select("class_name", "class_id"), "class_name", "left"
    )


def lookup_source_id(frames: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Look up ``source_id`` by exact match on ``stream_name``; null if it is not registered.

    A duplicate name in ``dim_source`` sets ``ambiguous_source`` instead of fanning out the join.
    """
    sources = dim_source.groupBy("stream_name").agg(
        F.min("source_id").alias("source_id"),
        (count("*") > 1).alias("ambiguous_source"),
    )
    return frames.join(sources, "stream_name", "left")


def resolve_missing_keys(
    facts: DataFrame, dim_class: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Backfill missing dimension keys from the names stored on the facts. ``is_relinked`` flags updated rows."""
    renamed = facts.withColumnsRenamed(
        {
            "class_id": "stored_class_id",
            "source_id": "stored_source_id",
            "unregistered_class": "class_name",
            "unregistered_stream": "stream_name",
        }
    )
    matched_source_id = expr("if(ambiguous_source, NULL, source_id)")
    key_columns = {
        "is_relinked": coalesce("class_id", matched_source_id).isNotNull(),
        "class_id": coalesce("stored_class_id", "class_id"),
        "source_id": coalesce("stored_source_id", matched_source_id),
    }
    resolved = lookup_source_id(
        lookup_class_id(renamed, dim_class), dim_source
    ).withColumns(key_columns)
    return resolved.selectExpr("*", *UNREGISTERED_NAMES).select(
        *facts.columns, "is_relinked"
    )


def join_classes(df: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Replace ``class_id`` with ``class_name``, dropping rows without a registered class.

    Reports aggregate by id first, so that this join runs on aggregates rather than raw facts.
    """
    return df.join(dim_class.select("class_id", "class_name"), "class_id").drop(
        "class_id"
    )


def build_dim_time(facts: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct detection time, using epoch microseconds as a stable id."""
    date = utc_date("full_ts")
    return (
        facts.select(col("detected_at").alias("full_ts"))
        .distinct()
        .select(
            "full_ts",
            unix_micros("full_ts").alias("time_id"),
            hour_of_day("full_ts").alias("hour"),
            dayofmonth(date).alias("day"),
            month(date).alias("month"),
            year(date).alias("year"),
            weekday_name(date).alias("day_of_week"),
        )
    )
