"""Warehouse jobs and data quality checks. Each job uses its own temporary warehouse and returns the stored result."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, zeroifnull

from framelytics.functions.times import hour_start, format_utc
from framelytics.jobs import export, loading, maintenance, retention, rollup, setup
from framelytics.operators import ingestion, quality, reports, summary
from framelytics.operators.detections import explode_detections
from framelytics.plans.snapshot import (
    AS_OF,
    read_table,
    read_tables,
    create_temp_table,
    create_temp_warehouse,
)
from framelytics.runtime import materialize, ensure_parallelism
from framelytics.schemas import (
    ARCHIVED_FACTS,
    CURRENT_BOXES,
    DETECTION_EVENTS,
    DETECTION_SUMMARY,
    DIM_CLASS,
    DIM_SOURCE,
    FACT_COLUMNS,
    MODEL_CLASSES,
    MODEL_OUTPUTS,
    STAGED_DETECTIONS,
)
from framelytics.sources.database import Database, embedded_database
from framelytics.sources.tables import Table
from framelytics.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

RETRY_DELAY = timedelta(minutes=5)
BACKFILL_START = datetime(2025, 3, 1, tzinfo=UTC)
BACKFILL_END = datetime(2025, 3, 16, 12, tzinfo=UTC)
ARCHIVE_CUTOFFS = (datetime(2025, 3, 3, tzinfo=UTC), datetime(2025, 3, 14, tzinfo=UTC))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent setup twice on a partial warehouse and return the row counts of its five tables."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DIM_CLASS, DIM_SOURCE, DETECTION_EVENTS
    )
    setup.create_warehouse(warehouse)
    setup.create_warehouse(warehouse)
    counts = (
        table.read().agg(
            lit(table.spec.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in warehouse.star_schema
    )
    return reduce(DataFrame.union, counts)


def _flag_new_rows(dimension: Table, existing: DataFrame) -> DataFrame:
    key = dimension.spec.id_column
    return (
        dimension.read()
        .join(existing.select(key, lit(False).alias("is_new")), key, "left")
        .fillna({"is_new": True})
    )


def register_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the classes found in the model outputs and return the class dimension."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_CLASS)
    existing = warehouse.dim_class.read()
    setup.register_classes(
        warehouse, *read_tables(spark, data_dir, MODEL_OUTPUTS, MODEL_CLASSES)
    )
    return _flag_new_rows(warehouse.dim_class, existing).select(
        "class_name", "category", "is_new", "class_id"
    )


def register_sources(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Register the streams found in the model outputs and return the source dimension."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_SOURCE)
    existing = warehouse.dim_source.read()
    setup.register_sources(warehouse, read_table(spark, data_dir, MODEL_OUTPUTS), now)
    return _flag_new_rows(warehouse.dim_source, existing).select(
        "stream_name", "created_at", "is_new", "source_id"
    )


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the time dimension from the fact table and return it."""
    warehouse = create_temp_warehouse(spark, data_dir, DETECTION_EVENTS)
    setup.fill_dim_time(warehouse)
    return warehouse.dim_time.read().select(
        "full_ts", "time_id", "hour", "day", "month", "year", "day_of_week"
    )


def _try_hourly_rollup(warehouse: Warehouse, now: datetime) -> None:
    try:
        _log.info("the summary has %d rows", rollup.hourly_rollup(warehouse, now))
    except quality.DataQualityError as error:
        _log.error("the summary was not refreshed: %s", error)


def hourly_rollup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the hourly rollup and return the summary. A data quality failure is logged and leaves it unchanged."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DETECTION_EVENTS, DIM_CLASS, DETECTION_SUMMARY
    )
    _try_hourly_rollup(warehouse, now)
    return warehouse.summary.read().select(*DETECTION_SUMMARY.columns)


def refresh_summary_legacy(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the summary after a refresh with an unaligned cutoff and a retry five minutes later."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DETECTION_EVENTS, DIM_CLASS, DETECTION_SUMMARY
    )
    rollup.refresh_unaligned(warehouse, now)
    rollup.refresh_unaligned(warehouse, now + RETRY_DELAY)
    return warehouse.summary.read().select(*DETECTION_SUMMARY.columns)


def backfill_summary(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
    now: datetime = AS_OF,
) -> DataFrame:
    """Backfill a range of past hours and return the summary."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DETECTION_EVENTS, DIM_CLASS, DETECTION_SUMMARY
    )
    rollup.backfill_summary(warehouse, start, end, now)
    return warehouse.summary.read().select(*DETECTION_SUMMARY.columns)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored summary against the fact table to find missing, duplicate or stale rows."""
    return summary.reconcile_summary(
        *read_tables(spark, data_dir, DETECTION_SUMMARY, DETECTION_EVENTS, DIM_CLASS)
    )


def late_fact_hours(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find the hours that need a backfill because late-arriving facts missed the hourly rollup."""
    return ingestion.late_fact_hours(read_table(spark, data_dir, DETECTION_EVENTS), now)


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the fact table's not-null and length constraints in the staged facts."""
    return quality.check_row_constraints(
        read_table(spark, data_dir, STAGED_DETECTIONS), DETECTION_EVENTS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the combined stored and staged facts, the dimensions and the summary."""
    facts, staged, dim_class, dim_source, summary_df = read_tables(
        spark,
        data_dir,
        DETECTION_EVENTS,
        STAGED_DETECTIONS,
        DIM_CLASS,
        DIM_SOURCE,
        DETECTION_SUMMARY,
    )

    def check(
        name: str, df: DataFrame, key_columns: tuple[str, ...], key_text: Column
    ) -> DataFrame:
        duplicates = quality.check_unique(df, key_columns)
        return duplicates.select(
            lit(name).alias("check_name"), key_text.alias("key_value"), "n_rows"
        )

    all_ids = facts.select("detection_id").union(staged.select("detection_id"))
    checks = [
        check(
            "detection_id",
            all_ids,
            ("detection_id",),
            col("detection_id").cast("string"),
        ),
        check("class_name", dim_class, DIM_CLASS.natural_key, col("class_name")),
        check("stream_name", dim_source, DIM_SOURCE.natural_key, col("stream_name")),
        check(
            "hour_class",
            summary_df,
            summary.SUMMARY_KEY,
            concat_ws("|", format_utc("hour_bucket"), "class_name"),
        ),
    ]
    return reduce(DataFrame.union, checks)


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts whose class or source foreign key has no matching dimension row."""
    return quality.find_orphans(
        *read_tables(spark, data_dir, STAGED_DETECTIONS, DIM_CLASS, DIM_SOURCE)
    )


def load_staged_detections(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Bulk-load the staged facts and return the inserted rows."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DETECTION_EVENTS, DIM_CLASS, DIM_SOURCE
    )
    previous_version = warehouse.facts.version()
    loading.load_staged_detections(
        warehouse, read_table(spark, data_dir, STAGED_DETECTIONS), now
    )
    return warehouse.facts.read_since(previous_version).select(*FACT_COLUMNS)


def load_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded model outputs into an empty fact table and return its rows."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_CLASS, DIM_SOURCE)
    outputs, model_classes = read_tables(spark, data_dir, MODEL_OUTPUTS, MODEL_CLASSES)
    loading.load_model_outputs(warehouse, ensure_parallelism(outputs), model_classes)
    return warehouse.facts.read().select("call_id", "box_index", *FACT_COLUMNS)


def relink_unregistered_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts, relink them to late-arriving dimension rows, and return counts per stream and class."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_CLASS, DIM_SOURCE)
    outputs, model_classes = read_tables(spark, data_dir, MODEL_OUTPUTS, MODEL_CLASSES)
    loading.load_model_outputs(warehouse, ensure_parallelism(outputs), model_classes)
    setup.register_classes(warehouse, outputs, model_classes)
    setup.register_sources(warehouse, outputs)
    maintenance.relink_facts(warehouse)
    totals = reports.fact_inventory(
        warehouse.facts.read(), warehouse.dim_class.read(), warehouse.dim_source.read()
    )
    return totals.select(
        "stream_name", "class_name", "n_rows", "first_seen", "last_seen"
    )


def upsert_rescored_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded model outputs in one batch per model and return each frame's current boxes."""
    outputs = read_table(spark, data_dir, MODEL_OUTPUTS)
    target = create_temp_table(spark, CURRENT_BOXES)
    for (model_name,) in sorted(outputs.select("model_name").distinct().collect()):
        loading.upsert_rescored_frames(
            target, ensure_parallelism(outputs.filter(col("model_name") == model_name))
        )
    boxes = explode_detections(target.read())
    return boxes.select(
        "frame_id",
        "box_index",
        "call_id",
        "model_name",
        "cls",
        "conf",
        "x1",
        "y1",
        "x2",
        "y2",
    )


def remove_repeated_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table and return the removed detections."""
    return maintenance.deduplicate_detections(
        create_temp_warehouse(spark, data_dir, DETECTION_EVENTS).facts
    )


def compact_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact table into date partitions and return per-partition statistics."""
    facts = create_temp_warehouse(spark, data_dir, DETECTION_EVENTS).facts
    maintenance.compact(facts)
    return maintenance.describe_partitions(facts)


def archive_old_facts(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = ARCHIVE_CUTOFFS,
    now: datetime = AS_OF,
) -> DataFrame:
    """Archive facts up to each cutoff in order and return the live, archived and summary counts per hour."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DETECTION_EVENTS, DIM_CLASS, DETECTION_SUMMARY
    )
    archive = create_temp_table(spark, ARCHIVED_FACTS)
    for cutoff in cutoffs:
        retention.archive_old_facts(warehouse, archive, cutoff, now)
    hour = hour_start("detected_at").alias("hour_bucket")
    counts = (
        warehouse.facts.read().select(hour, lit(1).alias("live_facts")),
        archive.read().select(hour, lit(1).alias("archived_facts")),
        warehouse.summary.read().selectExpr(
            "hour_bucket", "1 AS summary_rows", "total_count AS summary_count"
        ),
    )
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return df.groupBy("hour_bucket").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in df.columns[1:])
    )


def _open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database configured in the environment, falling back to an embedded one."""
    configured = Database.from_environment(spark)
    return nullcontext(configured) if configured else embedded_database(spark)


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimensions and facts to temporary database tables, then read back and aggregate all rows."""
    specs = (DETECTION_EVENTS, DIM_CLASS, DIM_SOURCE)
    facts, *dimensions = read_tables(spark, data_dir, *specs)
    with _open_database(spark) as base_database, base_database.scratch_tables(
        *specs
    ) as database:
        for spec, df in zip(
            specs,
            (ensure_parallelism(facts.select(*FACT_COLUMNS)), *dimensions),
            strict=True,
        ):
            database.append(spec, df)
        return materialize(reports.fact_inventory(*map(database.read, specs)))


def export_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Export the summary to a temporary database table, re-export after a backfill and rollup, and read it back."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DETECTION_EVENTS, DIM_CLASS, DETECTION_SUMMARY
    )
    with _open_database(spark) as base_database, base_database.scratch_tables(
        DETECTION_SUMMARY
    ) as database:
        export.export_summary(warehouse, database)
        rollup.backfill_summary(warehouse, BACKFILL_START, BACKFILL_END, now)
        _try_hourly_rollup(warehouse, now)
        _log.info(
            "the database's summary has %d rows",
            export.export_summary(warehouse, database),
        )
        return materialize(database.read(DETECTION_SUMMARY))
