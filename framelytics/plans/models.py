"""Queries over recorded model calls: final boxes, latency, and accuracy against annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framelytics.functions.boxes import CORNERS, DEFAULT_THRESHOLDS, Thresholds
from framelytics.jobs.frames import quarantine_invalid_rows
from framelytics.operators import detections, evaluation, sketches, tuning
from framelytics.operators.annotations import parse_annotation_lines
from framelytics.operators.dimensions import resolve_class_names
from framelytics.plans.snapshot import read_table, read_tables, create_temp_table
from framelytics.runtime import ensure_parallelism
from framelytics.schemas import (
    BBOX_COLUMNS,
    DIM_CLASS,
    DIM_SOURCE,
    LABEL_FILES,
    MODEL_CLASSES,
    MODEL_OUTPUTS,
    REJECTED_LINES,
)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded model calls with enough partitions for non-maximum suppression to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, MODEL_OUTPUTS))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotation files with enough partitions for parsing to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, LABEL_FILES))


def annotated_outcomes(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    same_class: bool = True,
) -> DataFrame:
    """Match the recorded calls to the annotations, producing the input for the accuracy reports."""
    calls_df = read_calls(spark, data_dir)
    label_files_df = read_labels(spark, data_dir)
    return evaluation.match_annotations(
        calls_df, label_files_df, thresholds, same_class
    )


def suppress_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's final boxes after non-maximum suppression."""
    final_boxes_df = detections.suppress_overlaps(read_calls(spark, data_dir))
    return final_boxes_df.select("call_id", "box_index", "cls", "conf", *CORNERS)


def frame_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box counts and inference latency for each scored frame."""
    return detections.frame_stats(read_calls(spark, data_dir))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the written row count and latency of each recorded micro-batch."""
    model_classes_df, dim_source_df = read_tables(
        spark, data_dir, MODEL_CLASSES, DIM_SOURCE
    )
    return detections.batch_metrics(
        read_calls(spark, data_dir), model_classes_df, dim_source_df
    )


def unregistered_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boxes of each detected class that is missing from ``dim_class`` and so omitted from reports."""
    model_classes_df, dim_class_df = read_tables(
        spark, data_dir, MODEL_CLASSES, DIM_CLASS
    )
    return detections.unregistered_classes(
        read_calls(spark, data_dir), model_classes_df, dim_class_df
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detection counts over a grid of confidence and IoU thresholds."""
    return tuning.threshold_sweep(read_calls(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each pair of models on the frames that both scored."""
    return tuning.compare_models(read_table(spark, data_dir, MODEL_OUTPUTS))


def latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of per-frame latency on candidate box count for each model."""
    return tuning.latency_regression(read_table(spark, data_dir, MODEL_OUTPUTS))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of inference latency and capture-to-result delay."""
    return sketches.latency_percentiles(read_table(spark, data_dir, MODEL_OUTPUTS))


def scan_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid annotation lines into boxes in pixel coordinates. Other non-blank lines are quarantined."""
    label_files_df = read_labels(spark, data_dir)
    model_classes_df = read_table(spark, data_dir, MODEL_CLASSES)
    valid_df = quarantine_invalid_rows(
        parse_annotation_lines(label_files_df), create_temp_table(spark, REJECTED_LINES)
    )
    return resolve_class_names(valid_df, model_classes_df).select(
        "filename", "line_no", "cls", "class_name", *BBOX_COLUMNS
    )


def match_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true positives, false positives and false negatives of each call on an annotated image."""
    outcomes_df = annotated_outcomes(spark, data_dir)
    return outcomes_df.select(
        "call_id", "box_index", "line_no", "cls", "conf", "outcome", "iou"
    )


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per model and class at several confidence thresholds."""
    return evaluation.precision_recall(annotated_outcomes(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision per model and class at IoU 0.5, with no confidence threshold."""
    return evaluation.average_precision(
        annotated_outcomes(spark, data_dir, Thresholds(confidence=0.0))
    )


def class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including unmatched predictions and missed annotations."""
    return evaluation.class_confusion(
        annotated_outcomes(spark, data_dir, same_class=False)
    )
