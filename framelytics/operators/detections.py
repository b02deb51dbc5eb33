"""Transform a model's candidate boxes into final boxes, fact rows and per-batch metrics.

``calls`` are rows of ``schemas.MODEL_OUTPUTS``: one per model call, with its unfiltered candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from framelytics.functions import Sql
from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    FACT_MEASURES,
    Thresholds,
    postprocess_boxes,
)
from framelytics.operators.dimensions import (
    UNREGISTERED_NAMES,
    has_unknown_class,
    known_class_ranges,
    lookup_class_id,
    lookup_source_id,
    resolve_class_names,
)
from framelytics.operators.messages import UNUSABLE_FRAME_ID

RUN_NAME = "concat('batch_', batch_id) AS run_name"

# Latency is reported only for micro-batches that wrote facts. The legacy metric divides by the number
# of batches so far, so it is not a true average. It is kept for compatibility with existing charts.
LATENCY_METRICS = (
    "if(rows_written > 0, try_divide(total_ms, frames_timed), NULL) AS avg_latency_ms",
    "if(rows_written > 0, try_divide(total_ms, batch_id + 1), NULL) AS legacy_latency_ms",
)


def explode_detections(frames: DataFrame, boxes: Sql = "boxes") -> DataFrame:
    """Explode frames into one row per box, keeping the frame columns. Frames without boxes are dropped."""
    return frames.selectExpr("* EXCEPT (boxes)", f"inline({boxes})")


def explode_frames_outer(
    frames: DataFrame, boxes: Sql, *large_columns: str
) -> DataFrame:
    """Explode frames into one row per ``box``. A frame with a ``reason`` or no boxes gets one row with a null box.

    Stored once, the result feeds both the fact table and the frame-level tables. ``leads`` flags the
    first row of each frame, and only that row keeps the values of ``large_columns``.
    """
    exploded = frames.selectExpr(
        "*", f"posexplode_outer(if(reason IS NULL, {boxes}, NULL)) AS (box_no, box)"
    )
    flagged = exploded.selectExpr("* EXCEPT (box_no)", "nvl(box_no, 0) = 0 AS leads")
    return flagged.withColumns(
        {name: when(col("leads"), col(name)) for name in large_columns}
    )


def flatten_box_rows(df: DataFrame) -> DataFrame:
    """Flatten the ``box`` struct from ``explode_frames_outer`` into columns, dropping rows where it is null."""
    return df.filter("box IS NOT NULL").select("*", "box.*")


def suppress_overlaps(
    calls: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per box remaining after confidence filtering and non-maximum suppression (NMS)."""
    return explode_detections(calls, postprocess_boxes("boxes", thresholds))


def to_facts(
    boxes: DataFrame, vocabulary: DataFrame, dim_class: DataFrame
) -> DataFrame:
    """Add ``class_id`` and the fact table measures to exploded boxes that already have a ``source_id`` column."""
    with_class_id = lookup_class_id(resolve_class_names(boxes, vocabulary), dim_class)
    return with_class_id.selectExpr("*", *FACT_MEASURES, *UNREGISTERED_NAMES)


def validate_calls(
    calls: DataFrame,
    vocabulary: DataFrame,
    dim_source: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add ``source_id`` and a rejection ``reason``, which is null if the call can be stored in full."""
    known_ranges = known_class_ranges(vocabulary)
    # Check the raw candidates first: it is cheap and short-circuits NMS for nearly every call.
    unknown_checks = [
        has_unknown_class(boxes, known_ranges)
        for boxes in ("boxes", postprocess_boxes("boxes", thresholds))
    ]
    reason = f"""CASE WHEN boxes IS NULL THEN 'call_failed'
                      WHEN {UNUSABLE_FRAME_ID} THEN 'bad_frame_id'
                      WHEN {" AND ".join(unknown_checks)} THEN 'unknown_class'
                      WHEN ambiguous_source THEN 'ambiguous_source' END"""
    return lookup_source_id(calls, dim_source).selectExpr("*", f"{reason} AS reason")


def frame_stats(
    calls: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the candidate count, detection count and latency of each successful call, including empty frames."""
    return calls.filter("boxes IS NOT NULL").selectExpr(
        "call_id",
        "batch_id",
        "frame_id",
        "bigint(size(boxes)) AS n_candidates",
        f"bigint(size({postprocess_boxes('boxes', thresholds)})) AS n_detections",
        "latency_ms",
    )


def batch_metrics(
    calls: DataFrame,
    vocabulary: DataFrame,
    dim_source: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the metrics that each recorded micro-batch would report if its calls were loaded."""
    fact_count = expr(
        f"if(reason IS NULL, size({postprocess_boxes('boxes', thresholds)}), 0)"
    )
    return (
        validate_calls(calls, vocabulary, dim_source, thresholds)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_calls"),
            count("latency_ms").alias("frames_timed"),
            F.sum(fact_count).alias("rows_written"),
            # Sum as decimal so that the result does not depend on row order.
            F.sum(col("latency_ms").cast("decimal(24, 9)"))
            .cast("double")
            .alias("total_ms"),
        )
        .selectExpr(
            "batch_id",
            RUN_NAME,
            "n_calls",
            "frames_timed",
            "rows_written",
            *LATENCY_METRICS,
        )
    )


def unregistered_classes(
    calls: DataFrame,
    vocabulary: DataFrame,
    dim_class: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count detections of classes that are missing from ``dim_class`` and therefore excluded from reports."""
    class_counts = "transform(array_distinct(classes), cls -> struct(cls, size(filter(classes, other -> other = cls))))"
    per_class = (
        calls.selectExpr(
            "detected_at", f"{postprocess_boxes('boxes', thresholds)}.cls AS classes"
        )
        .selectExpr("detected_at", f"inline({class_counts}) AS (cls, n_boxes)")
        .groupBy("cls")
        .agg(
            F.sum("n_boxes").alias("n_boxes"),
            count("*").alias("n_calls"),
            F.max("detected_at").alias("last_seen"),
        )
        .withColumn(
            "box_share", col("n_boxes") / F.sum("n_boxes").over(Window.partitionBy())
        )
    )
    return (
        lookup_class_id(resolve_class_names(per_class, vocabulary), dim_class)
        .filter(col("class_id").isNull())
        .select("cls", "class_name", "n_boxes", "n_calls", "box_share", "last_seen")
    )
