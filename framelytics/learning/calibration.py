"""Confidence calibration: map a model's confidence to the probability that a box is correct.

The calibration is an isotonic regression on a histogram of confidences. Fitting takes one aggregation
regardless of the number of boxes and models, and produces a small lookup table to join at scoring time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    least,
    map_from_entries,
    rint,
    size,
    struct,
    when,
)

from framelytics.functions import Sql
from framelytics.functions.numbers import clamp

_STEPS = 20
# Pseudo-count for smoothing: each knot starts with this many boxes, at a hit rate equal to its confidence.
_PRIOR_BOXES = 50


def _range_sum(values: Sql) -> Sql:
    return f"aggregate(slice({values}, low + 1, high - low + 1), 0D, (total, value) -> total + value)"


def fit_calibration(examples: DataFrame) -> DataFrame:
    """Estimate each model's hit rate at evenly spaced confidences from ``model_name``, ``conf`` and ``is_hit``."""
    knots = f"sequence(0, {_STEPS})"
    # Find the closest non-decreasing rates with the max-min formula over all intervals containing each knot.
    isotonic = f"""transform({knots}, knot -> array_max(transform(sequence(0, knot), low ->
        array_min(transform(sequence(knot, {_STEPS}), high -> {_range_sum("hits")} / {_range_sum("boxes")})))))"""
    return (
        examples.groupBy(
            "model_name",
            rint(clamp(col("conf"), 0, 1) * _STEPS).cast("int").alias("knot"),
        )
        .agg(count_if("is_hit").alias("hits"), count("*").alias("boxes"))
        .groupBy("model_name")
        .agg(
            map_from_entries(
                collect_list(struct("knot", struct("hits", "boxes")))
            ).alias("seen")
        )
        .selectExpr(
            "model_name",
            f"transform({knots}, knot -> coalesce(seen[knot].hits, 0) + {_PRIOR_BOXES} * knot / {_STEPS}) AS hits",
            f"transform({knots}, knot -> coalesce(seen[knot].boxes, 0) + {_PRIOR_BOXES}) AS boxes",
        )
        .selectExpr("model_name", f"{isotonic} AS curve")
    )


def apply_calibration(boxes: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``p_hit`` by interpolating the model's calibration curve, falling back to ``conf`` if it has none."""
    curve, steps = col("curve"), size("curve") - 1
    position = clamp(col("conf"), 0, 1) * steps
    knot = least(floor(position), steps - 1).cast("int")
    low = get(curve, knot)
    high = get(curve, knot + 1)
    p_hit = when(curve.isNull(), col("conf")).otherwise(
        least(low + (high - low) * (position - knot), high)
    )
    return boxes.join(calibration, "model_name", "left").select(
        *boxes.columns, p_hit.alias("p_hit")
    )
