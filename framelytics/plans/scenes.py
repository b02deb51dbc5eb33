"""Scene analytics queries: class co-occurrence, spatial distribution and object tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framelytics.operators import scenes, spatial, tracks
from framelytics.plans.snapshot import read_table, read_tables
from framelytics.schemas import DETECTION_EVENTS, DIM_CLASS


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of objects in a single frame per camera, class and hour."""
    return scenes.peak_occupancy(read_table(spark, data_dir, DETECTION_EVENTS))


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of classes that occur in the same frame, with their lift."""
    return scenes.class_cooccurrence(
        *read_tables(spark, data_dir, DETECTION_EVENTS, DIM_CLASS)
    )


def frequent_class_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets: sets of classes that occur together in at least 0.5% of frames."""
    return scenes.frequent_class_sets(
        *read_tables(spark, data_dir, DETECTION_EVENTS, DIM_CLASS)
    )


def person_vehicle_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person boxes that largely overlap a vehicle box, such as riders and near misses."""
    return spatial.person_vehicle_overlaps(
        *read_tables(spark, data_dir, DETECTION_EVENTS, DIM_CLASS)
    )


def box_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection count and average box area per camera, class and grid cell."""
    return spatial.box_heatmap(read_table(spark, data_dir, DETECTION_EVENTS))


def activity_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected high-activity regions in each camera's view, such as doors and lanes."""
    return spatial.activity_zones(read_table(spark, data_dir, DETECTION_EVENTS))


def object_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each detection a track ID that identifies the same object across frames."""
    return tracks.object_tracks(read_table(spark, data_dir, DETECTION_EVENTS))


def hourly_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct tracked object counts and dwell times per camera, class and hour."""
    return tracks.hourly_object_counts(read_table(spark, data_dir, DETECTION_EVENTS))


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects that cross the vertical midline of each camera's view, by direction."""
    return tracks.line_crossings(read_table(spark, data_dir, DETECTION_EVENTS))
