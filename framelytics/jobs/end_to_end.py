"""End-to-end pipeline from image files to the hourly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelytics.functions.times import HOUR, as_utc
from framelytics.jobs.frames import publish_frames
from framelytics.jobs.rollup import hourly_rollup
from framelytics.jobs.setup import create_warehouse
from framelytics.operators.reports import class_leaderboard
from framelytics.schemas import REJECTED_FILES
from framelytics.sources.folders import IMAGE_PATTERN
from framelytics.sources.topics import Topic
from framelytics.streaming.batches import AVAILABLE_NOW
from framelytics.streaming.consumer import Consumer


def run_pipeline(
    files: DataFrame, topic: Topic, consumer: Consumer, pattern: str = IMAGE_PATTERN
) -> DataFrame:
    """Run setup, publish, consume and rollup, then return the leaderboard joined with the summary totals."""
    warehouse = consumer.warehouse
    started_at = as_utc()
    create_warehouse(warehouse)
    publish_frames(files, topic, warehouse.table(REJECTED_FILES), pattern=pattern)
    consumer.start(topic, "earliest", AVAILABLE_NOW).awaitTermination()
    finished_at = as_utc()
    hourly_rollup(warehouse, finished_at, max(finished_at - started_at, HOUR))

    class_totals = (
        warehouse.summary.read()
        .groupBy("class_name")
        .agg(F.sum("total_count").alias("summary_total"))
    )
    leaderboard = class_leaderboard(warehouse.facts.read(), warehouse.dim_class.read())
    return (
        leaderboard.join(class_totals, "class_name", "left")
        .orderBy("place")
        .drop("place")
    )
