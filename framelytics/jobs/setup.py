"""Create the star schema and populate its dimensions. All jobs are idempotent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
)

from framelytics.functions.boxes import DEFAULT_THRESHOLDS
from framelytics.functions.times import as_utc, in_period, timestamp_literal
from framelytics.operators.dimensions import build_dim_time
from framelytics.operators.messages import DEFAULT_STREAM
from framelytics.runtime import run_concurrently
from framelytics.sources.tables import Period, Table
from framelytics.sources.warehouse import Warehouse

# Class-to-category mapping used to seed every new warehouse.
SEED_CLASSES = {
    "person": "human",
    "car": "vehicle",
    "truck": "vehicle",
    "bicycle": "vehicle",
    "motorcycle": "vehicle",
    "bus": "vehicle",
    "dog": "animal",
    "cat": "animal",
    "chair": "furniture",
    "laptop": "electronics",
}


def create_warehouse(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Create any missing star schema tables and seed the class and source dimensions."""
    for table in warehouse.star_schema:
        table.create()
    run_concurrently(
        warehouse.spark,
        lambda: seed_dim_class(warehouse),
        lambda: seed_dim_source(warehouse, now=now),
    )


def _add_members(dimension: Table, members: DataFrame) -> None:
    """Insert members with a new, valid natural key, using ids above the current maximum. Existing rows are unchanged."""
    (key_column,) = dimension.spec.natural_key
    valid = members.filter(length(key_column) <= dimension.spec.max_length[key_column])
    expected_version = dimension.version()
    dimension.append(
        valid.join(dimension.read(), key_column, "left_anti"),
        assign_ids=True,
        only_at_version=expected_version,
    )


def seed_dim_class(
    warehouse: Warehouse, categories: Mapping[str, str | None] = SEED_CLASSES
) -> None:
    """Register classes from a name-to-category mapping. Ids are assigned in mapping order."""
    entries = map_from_arrays(lit(list(categories)), lit(list(categories.values())))
    seeds = warehouse.spark.range(1, numPartitions=1).select(
        explode(entries).alias("class_name", "category")
    )
    _add_members(warehouse.dim_class, seeds)


def seed_dim_source(
    warehouse: Warehouse,
    names: Sequence[str] = (DEFAULT_STREAM,),
    now: datetime | None = None,
) -> None:
    """Register streams by name."""
    seeds = warehouse.spark.range(1, numPartitions=1).select(
        explode(array_distinct(lit(list(names)))).alias("stream_name"),
        timestamp_literal(as_utc(now)).alias("created_at"),
    )
    _add_members(warehouse.dim_source, seeds)


def register_classes(
    warehouse: Warehouse,
    calls: DataFrame,
    vocabulary: DataFrame,
    min_confidence: float = DEFAULT_THRESHOLDS.confidence,
) -> None:
    """Register, without a category, every class that has a candidate box at or above ``min_confidence``."""
    candidates = calls.select(inline(arrays_zip("boxes.cls", "boxes.conf")))
    confident = candidates.filter(col("conf") >= min_confidence)
    _add_members(
        warehouse.dim_class,
        confident.join(vocabulary, "cls").select("class_name").distinct(),
    )


def register_sources(
    warehouse: Warehouse, frames: DataFrame, now: datetime | None = None
) -> None:
    """Register every ``stream_name`` that occurs in ``frames``."""
    names = frames.select("stream_name").distinct()
    _add_members(
        warehouse.dim_source,
        names.withColumn("created_at", timestamp_literal(as_utc(now))),
    )


def fill_dim_time(warehouse: Warehouse, period: Period | None = None) -> None:
    """Insert missing detection timestamps into the time dimension, optionally limited to ``period``."""
    facts = warehouse.facts.read(period)
    existing = warehouse.dim_time.read(period)
    if period:
        facts = facts.filter(in_period("detected_at", period.start, period.end))
    warehouse.dim_time.append(
        build_dim_time(facts).join(existing, "full_ts", "left_anti")
    )
