"""Threshold tuning, model comparison and capacity planning from inference logs, without ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from framelytics.functions import Sql
from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    filter_by_confidence,
    iou,
    postprocess_boxes,
    non_max_suppression,
)
from framelytics.operators.evaluation import MATCH_IOU


def threshold_sweep(
    calls: DataFrame,
    conf_pcts: Sequence[int] = (25, 40, 55, 70),
    iou_pcts: Sequence[int] = (30, 45, 60),
) -> DataFrame:
    """Compute each model's detection metrics for every combination of confidence and IoU threshold.

    A box can only be suppressed by a higher-ranked one, so non-maximum suppression runs once per IoU
    threshold, at the lowest confidence threshold. Higher confidence thresholds just filter that result.
    """

    def build_metrics(pct: int) -> Sql:
        meets_threshold = f"conf >= {pct / 100}D"
        return f"""struct({pct} AS conf_pct, iou_pct, count_if(coalesce(rank, 0) = 0) AS n_calls,
                          count_if(rank = 0 AND {meets_threshold}) AS calls_with_boxes, count_if({meets_threshold}) AS n_boxes,
                          avg(if({meets_threshold}, conf, NULL)) AS avg_conf)"""

    stack_args = ", ".join(
        f"{pct}, {non_max_suppression('ranked', pct / 100)}.conf" for pct in iou_pcts
    )
    return (
        calls.filter("boxes IS NOT NULL")
        .selectExpr(
            "model_name",
            f"{filter_by_confidence('boxes', min(conf_pcts) / 100)} AS ranked",
        )
        .selectExpr(
            "model_name",
            f"stack({len(iou_pcts)}, {stack_args}) AS (iou_pct, confidences)",
        )
        .selectExpr(
            "model_name", "iou_pct", "posexplode_outer(confidences) AS (rank, conf)"
        )
        .groupBy("model_name", "iou_pct")
        .agg(array(*(expr(build_metrics(pct)) for pct in conf_pcts)).alias("volumes"))
        .selectExpr("model_name", "inline(volumes)")
    )


def _count_overlapping_boxes(boxes: Sql, other_boxes: Sql, cls: Sql) -> Sql:
    """Build SQL that counts the ``boxes`` of class ``cls`` matching a same-class box in ``other_boxes`` by IoU."""
    has_match = f"exists({other_boxes}, other -> other.cls = {cls} AND {iou('own', 'other')} >= {MATCH_IOU}D)"
    return f"size(filter({boxes}, own -> own.cls = {cls} AND {has_match}))"


def compare_models(
    calls: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute box counts and agreement per model pair and class, on the frames that both models scored.

    Only each model's earliest call per frame is used, so a frame's group holds one result per model.
    """
    postprocessed = f"struct(result.model_name AS model_name, {postprocess_boxes('result.boxes', thresholds)} AS boxes)"
    agreement = f"""transform(array_union(a.boxes.cls, b.boxes.cls), found -> struct(
        found AS cls,
        size(filter(a.boxes, it -> it.cls = found)) AS boxes_a,
        size(filter(b.boxes, it -> it.cls = found)) AS boxes_b,
        {_count_overlapping_boxes("a.boxes", "b.boxes", "found")} AS agreed_a,
        {_count_overlapping_boxes("b.boxes", "a.boxes", "found")} AS agreed_b))"""
    return (
        calls.filter("frame_id IS NOT NULL AND boxes IS NOT NULL")
        .groupBy("frame_id", "model_name")
        .agg(min_by("boxes", struct("scored_at", "call_id")).alias("boxes"))
        .groupBy("frame_id")
        .agg(sort_array(collect_list(struct("model_name", "boxes"))).alias("results"))
        .filter("size(results) > 1")
        .selectExpr(f"transform(results, result -> {postprocessed}) AS results")
        .selectExpr("results", "posexplode_outer(results) AS (position, a)")
        .selectExpr("a", "explode(slice(results, position + 2, size(results))) AS b")
        .selectExpr(
            "a.model_name AS model_a", "b.model_name AS model_b", f"inline({agreement})"
        )
        .groupBy("model_a", "model_b", "cls")
        .agg(
            count("*").alias("n_frames"),
            *(
                F.sum(name).alias(name)
                for name in ("boxes_a", "boxes_b", "agreed_a", "agreed_b")
            ),
        )
    )


def latency_regression(calls: DataFrame) -> DataFrame:
    """Fit a least-squares regression of latency on candidate count per model, and report its RMSE."""
    latency = col("latency_ms")
    n_candidates = array_size("boxes.cls")
    slope = regr_slope(latency, n_candidates)
    residual_variance = var_pop(latency) - slope * covar_pop(latency, n_candidates)
    metrics = {
        "base_ms": regr_intercept(latency, n_candidates),
        "ms_per_candidate": slope,
        "rmse_ms": sqrt(greatest(residual_variance, lit(0.0))),
    }
    can_fit = F.min(n_candidates) < F.max(n_candidates)
    return (
        calls.filter(latency.isNotNull() & (n_candidates >= 0))
        .groupBy("model_name")
        .agg(
            count("*").alias("n_calls"),
            *(when(can_fit, value).alias(name) for name, value in metrics.items()),
        )
    )
