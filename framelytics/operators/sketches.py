"""Approximate distinct counts and percentiles from mergeable sketches, where exact results are too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stack,
    trunc,
    xxhash64,
)

from framelytics.functions.times import seconds_between, utc_date
from framelytics.operators.dimensions import join_classes

# 2^14 registers take 16 KiB at most, and give a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def daily_frame_sketches(facts: DataFrame, dim_class: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the frame ids per class and date."""
    sketches = facts.groupBy(
        "class_id", utc_date("detected_at").alias("sketch_date")
    ).agg(hll_sketch_agg(xxhash64("frame_id"), _HLL_LG_CONFIG_K).alias("frames"))
    return join_classes(sketches, dim_class)


def distinct_frames(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct frames per class by 'day', 'week' (from Monday) and 'all'."""
    day = col("sketch_date")
    periods = stack(
        lit(3), lit("day"), day, lit("week"), trunc(day, "week"), lit("all"), lit(None)
    )
    return (
        sketches.select("class_name", "frames", periods.alias("grain", "period_start"))
        .groupBy("class_name", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("frames")).alias("n_frames"))
    )


def _approx_percentiles(
    grouped: GroupedData,
    count_col: str,
    measures: Mapping[str, Column],
    pcts: Sequence[int],
) -> DataFrame:
    """Return one row per group and ``pct``, with the exact row count and each measure's approximate percentile."""
    quantiles = [pct / 100 for pct in pcts]
    estimates = [
        percentile_approx(value, quantiles, _PERCENTILE_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    rows = arrays_zip(lit(list(pcts)).alias("pct"), *estimates)
    return (
        grouped.agg(count("*").alias(count_col), rows.alias("rows"))
        .select("*", inline("rows"))
        .drop("rows")
    )


def confidence_quantiles(
    facts: DataFrame, dim_class: DataFrame, pcts: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate confidence percentiles per class."""
    estimates = _approx_percentiles(
        facts.groupBy("class_id"), "total", {"confidence": col("confidence")}, pcts
    )
    return join_classes(estimates, dim_class).select(
        "class_name", "pct", "total", "confidence"
    )


def latency_percentiles(
    calls: DataFrame, pcts: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of inference latency and capture-to-result delay per model and day."""
    timed_calls = calls.filter(col("latency_ms").isNotNull()).withColumn(
        "scored_date", utc_date("scored_at")
    )
    measures = {
        "latency_ms": col("latency_ms"),
        "delay_seconds": seconds_between("detected_at", "scored_at"),
    }
    estimates = _approx_percentiles(
        timed_calls.groupBy("model_name", "scored_date"), "n_calls", measures, pcts
    )
    return estimates.select("model_name", "scored_date", "pct", "n_calls", *measures)
