"""ML models trained on a snapshot's earlier weeks and applied to the remaining data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from framelytics.learning import calibration, crops, false_alarms, forecast, shapes
from framelytics.plans.models import annotated_outcomes, read_calls, read_labels
from framelytics.plans.snapshot import (
    LAST_WEEK,
    split_at_timestamp,
    read_table,
    read_tables,
    create_temp_table,
)
from framelytics.runtime import materialize, temp_folder, ensure_image_parallelism
from framelytics.schemas import CALIBRATION, DETECTION_EVENTS, DIM_CLASS, IMAGE_FILES


def box_shape_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster bounding boxes into nine typical shapes that summarize the detected object sizes."""
    return shapes.cluster_box_shapes(
        read_table(spark, data_dir, DETECTION_EVENTS), seed=seed
    )


def forecast_hourly_counts(
    spark: SparkSession, data_dir: str, start: datetime = LAST_WEEK
) -> DataFrame:
    """Return forecast and actual hourly detection counts per class for the week beginning at ``start``."""
    return forecast.forecast_hourly_counts(
        *read_tables(spark, data_dir, DETECTION_EVENTS, DIM_CLASS), start
    )


def calibrate_confidence(
    spark: SparkSession, data_dir: str, train_until: datetime = LAST_WEEK
) -> DataFrame:
    """Return the calibrated true positive probability and actual outcome of each recent annotated box."""
    boxes_df = annotated_outcomes(spark, data_dir).filter(col("outcome") != "miss")
    examples_df = boxes_df.select(
        "call_id",
        "box_index",
        "model_name",
        "conf",
        (col("outcome") == "hit").alias("is_hit"),
        "detected_at",
    )
    train_df, holdout_df = split_at_timestamp(
        materialize(examples_df), "detected_at", train_until
    )
    calibration_table = create_temp_table(spark, CALIBRATION)
    calibration_table.append(calibration.fit_calibration(train_df))
    return calibration.apply_calibration(
        holdout_df.drop("detected_at"), calibration_table.read()
    )


def false_alarm_classifier(
    spark: SparkSession, data_dir: str, train_until: datetime = LAST_WEEK
) -> DataFrame:
    """Predict the probability that each recent box, annotated or not, is a false positive."""
    examples_df = false_alarms.build_box_examples(
        read_calls(spark, data_dir), read_labels(spark, data_dir), train_until
    )
    train_df, holdout_df = split_at_timestamp(
        materialize(examples_df), "detected_at", train_until
    )
    model_path = str(temp_folder(spark, "false-alarm-model"))
    false_alarms.train_false_alarm_model(train_df, model_path)
    return false_alarms.score_false_alarms(holdout_df.drop("detected_at"), model_path)


def crop_classifier(
    spark: SparkSession, data_dir: str, train_until: datetime = LAST_WEEK
) -> DataFrame:
    """Return the predicted and ground-truth class of each annotated crop in the recent images."""
    files_df = ensure_image_parallelism(read_table(spark, data_dir, IMAGE_FILES))
    examples_df = crops.build_crop_examples(files_df, read_labels(spark, data_dir))
    train_df, holdout_df = split_at_timestamp(
        materialize(examples_df), "modified_at", train_until
    )
    model_path = str(temp_folder(spark, "crop-classifier"))
    crops.train_crop_classifier(train_df, model_path)
    return crops.classify_crops(holdout_df.drop("modified_at"), model_path)
