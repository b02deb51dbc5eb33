"""Distributed prefix scans: running aggregates that avoid moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    spark_partition_id,
    zeroifnull,
)

from framelytics.runtime import materialize


def _scan(
    rows: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Range-partition by ``order``, scan each partition, and combine with the aggregate of preceding partitions.

    The shuffle partition count bounds the size of the only unpartitioned window and of its broadcast.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("scan_range", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("scan_range").agg(
        aggregate(value).alias("total")
    )
    preceding_partitions = Window.orderBy("scan_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefixes = partition_totals.select(
        "scan_range", aggregate("total").over(preceding_partitions).alias("scan_carry")
    )
    preceding_rows = (
        Window.partitionBy("scan_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = partitioned.withColumn(name, aggregate(value).over(preceding_rows)).join(
        broadcast(prefixes), "scan_range"
    )
    return scanned.select(
        *rows.columns, combine(col("scan_carry"), col(name)).alias(name)
    )


def sum_before(
    rows: DataFrame, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over all preceding rows in ``order``, or 0 if none."""
    return _scan(
        rows,
        order,
        value,
        name,
        F.sum,
        lambda prefix, local: zeroifnull(prefix) + zeroifnull(local),
    )


def max_before(
    rows: DataFrame, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over all preceding rows in ``order``, or null if none."""
    return _scan(rows, order, value, name, F.max, greatest)
