"""Evaluate model predictions against ground-truth annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lit,
    try_divide,
)

from framelytics.functions import Sql
from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    intersects,
    iou,
    postprocess_boxes,
)
from framelytics.operators.annotations import annotations_by_picture
from framelytics.operators.skew import salted_join
from framelytics.runtime import materialize

MATCH_IOU = 0.5

_CONFIDENCE_BUCKETS = 1024
_MATCHES_SCHEMA = "array<struct<box_index:int,cls:bigint,conf:double,taken:struct<minus_iou:double,line_no:int,cls:bigint>>>"


def _is_unmatched(annotation: Sql, matches: Sql) -> Sql:
    return f"NOT exists({matches}, earlier -> earlier.taken.line_no <=> {annotation}.line_no)"


def match_boxes(boxes: Sql, annotations: Sql, same_class: bool = True) -> Sql:
    """Greedily match each box to the unmatched annotation with the highest IoU, if at least ``MATCH_IOU``.

    Ties go to the lowest line number. Returns one element per box, in order; ``taken`` is null if unmatched.
    """
    class_filter = "note.cls = box.cls" if same_class else "true"
    candidates = f"""transform(
        filter({annotations}, note -> {class_filter} AND {intersects("note", "box")} AND {_is_unmatched("note", "done")}),
        note -> struct(-{iou("box", "note")} AS minus_iou, note.line_no AS line_no, note.cls AS cls))"""
    best_match = f"array_min(filter({candidates}, it -> -it.minus_iou >= {MATCH_IOU}D))"
    result = f"struct(box.box_index AS box_index, box.cls AS cls, box.conf AS conf, {best_match} AS taken)"
    return f"aggregate({boxes}, CAST(array() AS {_MATCHES_SCHEMA}), (done, box) -> array_append(done, {result}))"


def match_annotations(
    calls: DataFrame,
    label_files: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    same_class: bool = True,
) -> DataFrame:
    """Evaluate each successful call on an annotated image, returning one row per box and per unmatched annotation.

    ``outcome`` is 'hit', 'false_alarm' or 'miss'. ``predicted_cls`` is the box's class, ``true_cls``
    is the annotation's, and ``cls`` is the first non-null of the two. Boxes and annotations are matched
    as arrays within one row per call, so the join is the only shuffle.
    """
    misses = f"""transform(filter(annotations, note -> {_is_unmatched("note", "matches")}),
                           note -> struct(NULL, NULL, NULL, struct(NULL, note.line_no, note.cls)))"""
    call_columns = ("call_id", "model_name", "detected_at")
    return (
        salted_join(calls, annotations_by_picture(label_files), ["filename"], "call_id")
        .filter("boxes IS NOT NULL")
        .selectExpr(
            "*",
            f"{match_boxes(postprocess_boxes('boxes', thresholds), 'annotations', same_class)} AS matches",
        )
        .selectExpr(
            *call_columns,
            f"inline(concat(matches, CAST({misses} AS {_MATCHES_SCHEMA})))",
        )
        .selectExpr(
            *call_columns,
            "box_index",
            "taken.line_no",
            "coalesce(cls, taken.cls) AS cls",
            "conf",
            "CASE WHEN box_index IS NULL THEN 'miss' WHEN taken IS NULL THEN 'false_alarm' ELSE 'hit' END AS outcome",
            "-taken.minus_iou AS iou",
            "taken.cls AS true_cls",
            "cls AS predicted_cls",
        )
    )


def precision_recall(
    outcomes: DataFrame, threshold_pcts: Sequence[int] = (40, 50, 60, 70, 80, 90)
) -> DataFrame:
    """Compute precision and recall per model and class at each confidence threshold."""
    points = (
        f"""struct({pct} AS threshold_pct, count_if(outcome = 'hit' AND conf >= {pct / 100}D) AS hits,
                   count_if(outcome = 'false_alarm' AND conf >= {pct / 100}D) AS false_alarms)"""
        for pct in threshold_pcts
    )
    return (
        outcomes.groupBy("model_name", "cls")
        .agg(
            count("line_no").alias("annotations"),
            array(*map(expr, points)).alias("curve"),
        )
        .selectExpr("model_name", "cls", "annotations", "inline(curve)")
        .selectExpr(
            "* EXCEPT (annotations)",
            "annotations - hits AS misses",
            "try_divide(hits, hits + false_alarms) AS box_precision",
            "try_divide(hits, annotations) AS box_recall",
        )
    )


def average_precision(outcomes: DataFrame) -> DataFrame:
    """Compute AP (area under the interpolated precision-recall curve) per model and class, and mAP per model.

    The curve needs running totals over all of a class's confidences. These are computed within narrow
    confidence buckets and then combined across buckets, so no task has to sort a whole class.
    """
    curve_keys = ["model_name", "cls"]
    bucket_keys = ["model_name", "cls", "band"]
    counts = materialize(
        outcomes.groupBy(*curve_keys, "conf").agg(
            count("box_index").alias("boxes"),
            count_if(col("outcome") == "hit").alias("hits"),
            count("line_no").alias("annotations"),
        )
    ).withColumn("band", coalesce(floor(col("conf") * _CONFIDENCE_BUCKETS), lit(-1)))

    def preceding_buckets_window(order: Column) -> WindowSpec:
        return (
            Window.partitionBy(*curve_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def running_window(order: Column) -> WindowSpec:
        return (
            Window.partitionBy(*bucket_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    count_columns = ("hits", "boxes")
    higher_window = preceding_buckets_window(desc("band"))
    lower_window = preceding_buckets_window(asc("band"))
    higher_buckets = counts.groupBy(*bucket_keys).agg(
        *(
            coalesce(F.sum(F.sum(name)).over(higher_window), lit(0)).alias(
                f"{name}_above"
            )
            for name in count_columns
        )
    )
    hits, boxes = (
        col(f"{name}_above") + F.sum(name).over(running_window(desc("conf")))
        for name in count_columns
    )
    points = counts.join(higher_buckets, bucket_keys).withColumn(
        "precision", try_divide(hits, boxes)
    )
    lower_buckets = points.groupBy(*bucket_keys).agg(
        F.max(F.max("precision")).over(lower_window).alias("best_below")
    )
    return (
        points.withColumn(
            "best_in_band", F.max("precision").over(running_window(asc("conf")))
        )
        .join(lower_buckets, bucket_keys)
        .groupBy(*curve_keys)
        .agg(
            F.sum("annotations").alias("n_annotations"),
            F.sum("boxes").alias("n_boxes"),
            F.sum(col("hits") * greatest("best_in_band", "best_below", lit(0.0))).alias(
                "area"
            ),
        )
        .filter(col("n_annotations") > 0)
        .select(
            *curve_keys,
            "n_annotations",
            "n_boxes",
            (col("area") / col("n_annotations")).alias("avg_precision"),
        )
        .withColumn(
            "mean_avg_precision",
            avg("avg_precision").over(Window.partitionBy("model_name")),
        )
    )


def class_confusion(outcomes: DataFrame) -> DataFrame:
    """Build each model's confusion matrix from class-agnostic matches. A null class represents background."""
    return outcomes.groupBy("model_name", "true_cls", "predicted_cls").agg(
        count("*").alias("total")
    )
