"""The warehouse: star schema and job log tables stored under one location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framelytics import schemas
from framelytics.operators.visits import join_up_visits
from framelytics.operators.windows import add_up_windows
from framelytics.schemas import TableSpec
from framelytics.sources.tables import Table

STORED_TABLES = {
    spec.name: spec
    for spec in (*schemas.STAR_SCHEMA, *schemas.LOG_TABLES, *schemas.DERIVED_TABLES)
}
# Maps each table that streams append partial aggregates to, to the function that merges them on read.
MERGE_ON_READ_FUNCTIONS = {
    schemas.SLIDING_COUNTS: add_up_windows,
    schemas.DAILY_VISITS: join_up_visits,
}


class Warehouse:
    """Provides access to the tables. Construction does no I/O; ``jobs.setup.create_warehouse`` initializes them."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.facts = self.table(schemas.DETECTION_EVENTS)
        self.summary = self.table(schemas.DETECTION_SUMMARY)
        self.dim_class = self.table(schemas.DIM_CLASS)
        self.dim_source = self.table(schemas.DIM_SOURCE)
        self.dim_time = self.table(schemas.DIM_TIME)
        self.rejected_frames = self.table(schemas.REJECTED_FRAMES)
        self.quarantined_facts = self.table(schemas.QUARANTINED_FACTS)
        self.calls = self.table(schemas.RECORDED_CALLS)
        self.run_metrics = self.table(schemas.RUN_METRICS)

    @property
    def star_schema(self) -> tuple[Table, ...]:
        return self.dim_class, self.dim_source, self.dim_time, self.facts, self.summary

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location}/{spec.name}", spec)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.location}/checkpoints/{job_name}"

    def register_views(self, *specs: TableSpec) -> None:
        """Register current table snapshots as temp views for ``spark.sql``. Defaults to all existing tables."""
        for spec in specs or [
            spec for spec in STORED_TABLES.values() if self.table(spec).exists()
        ]:
            df = self.table(spec).read()
            (
                MERGE_ON_READ_FUNCTIONS[spec](df)
                if spec in MERGE_ON_READ_FUNCTIONS
                else df
            ).createOrReplaceTempView(spec.name)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the current table snapshots."""
        self.register_views()
        return self.spark.sql(query)
