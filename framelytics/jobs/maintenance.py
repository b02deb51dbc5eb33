"""Table maintenance jobs. They can run while a consumer appends to the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name

from framelytics.operators.dimensions import resolve_missing_keys
from framelytics.operators.quality import find_repeated_detections
from framelytics.runtime import materialize
from framelytics.sources.tables import DATE_COLUMN, Period, Table
from framelytics.sources.warehouse import Warehouse


def deduplicate_detections(facts: Table) -> DataFrame:
    """Remove duplicate facts, keeping the first occurrence, and return the removed rows.

    Only the affected date partitions are rewritten.
    """
    duplicates = materialize(find_repeated_detections(facts.read()))
    if dates := facts.dates_of(duplicates):
        facts.rewrite(
            lambda existing: existing.join(duplicates, "detection_id", "left_anti"),
            dates,
        )
    return duplicates


def relink_facts(warehouse: Warehouse) -> None:
    """Resolve missing dimension keys for facts whose class or stream was registered after they were loaded.

    Only the affected date partitions are rewritten. Run a backfill afterwards to update the summary.
    """
    facts = warehouse.facts
    dimensions = (warehouse.dim_class.read(), warehouse.dim_source.read())
    unresolved = facts.read().filter(
        "unregistered_class IS NOT NULL OR unregistered_stream IS NOT NULL"
    )
    if dates := facts.dates_of(
        resolve_missing_keys(unresolved, *dimensions).filter("is_relinked")
    ):
        facts.rewrite(
            lambda existing: resolve_missing_keys(existing, *dimensions), dates
        )


def deduplicate_sources(warehouse: Warehouse) -> None:
    """Deduplicate sources by exact name, keeping the lowest id, so that their frames are no longer rejected."""

    def deduplicate_by_name(sources: DataFrame) -> DataFrame:
        min_ids = sources.groupBy("stream_name").agg(
            F.min("source_id").alias("source_id")
        )
        return sources.join(min_ids, "source_id", "left_semi")

    warehouse.dim_source.rewrite(deduplicate_by_name)


def _require_same_count(old: DataFrame, new: DataFrame) -> None:
    old_count, new_count = old.count(), new.count()
    if old_count != new_count:
        raise RuntimeError(
            f"compaction wrote {new_count} rows for {old_count}; the table was left as it was"
        )


def compact(table: Table, period: Period | None = None) -> None:
    """Compact the small files in ``period``, or in the whole table, into fewer files sorted by time.

    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` sets the target size. The new files replace the
    old ones only after the row counts are verified to match.
    """

    def rebalance(df: DataFrame) -> DataFrame:
        return df if table.spec.divided_by else df.hint("rebalance")

    table.rewrite(rebalance, period, audit=_require_same_count)


def describe_partitions(facts: Table) -> DataFrame:
    """Return control totals and the data file count for each date partition of the fact table."""
    df = facts.read()
    frame_counts = df.groupBy(DATE_COLUMN).agg(
        count_distinct("frame_id").alias("n_frames")
    )
    grouped_by_file = df.withColumn("file", input_file_name()).groupBy(
        DATE_COLUMN, "file"
    )
    return (
        grouped_by_file.agg(
            count("*").alias("n_rows"),
            F.min("detection_id").alias("lowest"),
            F.max("detection_id").alias("highest"),
            F.sum("confidence").alias("confidence_sum"),
        )
        .unionByName(frame_counts, allowMissingColumns=True)
        .groupBy(DATE_COLUMN)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_frames").alias("n_frames"),
            F.min("lowest").alias("min_detection_id"),
            F.max("highest").alias("max_detection_id"),
            F.sum("confidence_sum").alias("confidence_sum"),
            count("file").cast("int").alias("n_files"),
        )
    )
