"""Aggregate detections into a cube by date, camera and category.

Distinct frame counts are not additive, and a naive distinct count shuffles every frame id once for
each of the eight grouping sets. However, nearly every frame has one date and one camera, and frames
that also have the same classes fall into exactly the same groups. Frames are therefore pre-aggregated
by that signature in a single shuffle. Only the few ids spanning several dates or cameras stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    when,
)

from framelytics.functions.numbers import confidence_units, unrounded_mean_confidence
from framelytics.functions.times import utc_date
from framelytics.runtime import materialize

_DATE_SOURCE_KEY = ("event_date", "source_id")
# The bit that each cube dimension sets in ``subtotal_level`` when it is rolled up.
_GROUPING_BITS = {"event_date": 4, "stream_name": 2, "category": 1}


def _group_frames_by_signature(facts: DataFrame) -> DataFrame:
    """Return one row per signature (``kind``), date, source and class, with its frame count in ``frames``."""
    same_date_and_source = (
        "min(event_date) = max(event_date) AND min(source_id) <=> max(source_id)"
    )
    has_single_key = expr(
        f"{same_date_and_source} AND count(source_id) IN (0, count(*))"
    )
    frames = facts.groupBy("frame_id").agg(
        when(~has_single_key, col("frame_id")).alias("roaming_id"),
        *(F.min(name).alias(name) for name in _DATE_SOURCE_KEY),
        sort_array(collect_set("class_id")).alias("classes"),
        bool_or(col("class_id").isNull()).alias("has_unregistered"),
    )
    frame_counts = frames.groupBy(
        "roaming_id", *_DATE_SOURCE_KEY, "classes", "has_unregistered"
    ).agg(count("*").alias("frames"))
    signatures = materialize(
        frame_counts.withColumn("kind", monotonically_increasing_id())
    )

    classes = "explode(if(has_unregistered, array_append(classes, NULL), classes)) AS class_id"
    # Materialize these separately so that Spark knows their small size when choosing a join strategy.
    multi_key_frames = materialize(
        signatures.filter("roaming_id IS NOT NULL").selectExpr(
            "roaming_id AS frame_id", "kind", "frames"
        )
    )
    return (
        signatures.filter("roaming_id IS NULL")
        .selectExpr("kind", "frames", *_DATE_SOURCE_KEY, classes)
        .union(
            facts.join(multi_key_frames, "frame_id")
            .select("kind", "frames", *_DATE_SOURCE_KEY, "class_id")
            .distinct()
        )
    )


def category_source_cube(
    facts: DataFrame, dim_class: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """Aggregate detections, distinct frames and mean confidence by date, camera and category, with all subtotals.

    ``subtotal_level`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for camera and 1 for category.
    """
    dated_facts = facts.withColumn("event_date", utc_date("detected_at"))
    totals = dated_facts.groupBy(*_DATE_SOURCE_KEY, "class_id").agg(
        count("*").alias("total"), F.sum(confidence_units()).alias("units")
    )
    dimensions = [
        f"if(subtotal_level & {bit} = 0, {name}, NULL) AS {name}"
        for name, bit in _GROUPING_BITS.items()
    ]
    return (
        totals.unionByName(
            _group_frames_by_signature(dated_facts), allowMissingColumns=True
        )
        .join(dim_class.select("class_id", "category"), "class_id", "left")
        .join(dim_source.select("source_id", "stream_name"), "source_id", "left")
        .selectExpr("*", "explode(sequence(0, 7)) AS subtotal_level")
        .selectExpr("subtotal_level", *dimensions, "kind", "frames", "total", "units")
        .groupBy("subtotal_level", *_GROUPING_BITS, "kind", "frames")
        .agg(F.sum("total").alias("total"), F.sum("units").alias("units"))
        .groupBy("subtotal_level", *_GROUPING_BITS)
        .agg(
            F.sum("total").alias("total"),
            F.sum("frames").alias("n_frames"),
            unrounded_mean_confidence(F.sum("units"), F.sum("total")).alias(
                "avg_confidence"
            ),
        )
    )
