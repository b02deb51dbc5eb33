"""Helpers for accessing snapshot tables, and default timestamps for the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from framelytics.functions.times import timestamp_literal
from framelytics.runtime import temp_folder
from framelytics.schemas import TableSpec
from framelytics.sources.tables import Table
from framelytics.sources.topics import FolderTopic
from framelytics.sources.warehouse import Warehouse

# The snapshot timestamp, the start of its last day, and the start of its last week.
AS_OF = datetime(2025, 3, 17, 17, 5, tzinfo=UTC)
LAST_DAY = datetime(2025, 3, 17, tzinfo=UTC)
LAST_WEEK = datetime(2025, 3, 10, tzinfo=UTC)


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(table_path(data_dir, spec))


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


def split_at_timestamp(
    df: DataFrame, column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows at or after it."""
    is_before_cutoff = df[column] < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a temporary warehouse and attach the snapshot tables in ``specs`` without copying their data."""
    warehouse = Warehouse(spark, temp_folder(spark, "warehouse"))
    for spec in specs:
        warehouse.table(spec).attach(table_path(data_dir, spec))
    return warehouse


def create_temp_table(spark: SparkSession, spec: TableSpec) -> Table:
    """Create an empty temporary table."""
    return Table(spark, temp_folder(spark, spec.name), spec)


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty temporary topic."""
    return FolderTopic(spark, temp_folder(spark, "topics"))


def temp_checkpoint_path(spark: SparkSession) -> str:
    return str(temp_folder(spark, "checkpoint"))
