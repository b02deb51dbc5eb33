"""Incrementally refresh live tables after appends to, or maintenance of, the fact table.

An append-only stream misses facts that are attached, relinked or deleted, so each live table
tracks the fact table version it reflects. Appended facts are applied incrementally, and dates
whose facts were rewritten are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from framelytics.functions.times import DAY, hour_start, utc_date
from framelytics.operators.summary import hourly_class_summary
from framelytics.operators.visits import slot_spans
from framelytics.operators.windows import window_sums
from framelytics.runtime import temp_folder
from framelytics.schemas import DAILY_VISITS, LIVE_SUMMARY, SLIDING_COUNTS, TableSpec
from framelytics.sources.tables import MicroBatch, Table
from framelytics.sources.warehouse import MERGE_ON_READ_FUNCTIONS, Warehouse
from framelytics.streaming.aggregates import append_partial_aggregates
from framelytics.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

_PARTIAL_AGGREGATORS = {SLIDING_COUNTS: window_sums, DAILY_VISITS: slot_spans}
LIVE_TABLES = (LIVE_SUMMARY, *_PARTIAL_AGGREGATORS)

_FACTS_VERSION_KEY = "version of the facts"


def _compute_live_rows(
    warehouse: Warehouse, live_table: Table, facts: DataFrame
) -> DataFrame:
    facts = facts.filter("detected_at IS NOT NULL")
    if live_table.spec is LIVE_SUMMARY:
        return hourly_class_summary(facts, warehouse.dim_class.read())
    return MERGE_ON_READ_FUNCTIONS[live_table.spec](
        _PARTIAL_AGGREGATORS[live_table.spec](facts)
    )


def refresh_live_table(warehouse: Warehouse, live_table: Table) -> None:
    """Sync one of the ``LIVE_TABLES`` with the current fact table version in a single write."""
    facts = warehouse.facts
    last_version = live_table.last_batch(_FACTS_VERSION_KEY)
    version, changed_dates, is_append_only = facts.changes_since(max(last_version, 0))
    batch = MicroBatch(_FACTS_VERSION_KEY, version)
    if last_version < 0 or changed_dates is None:
        live_table.rewrite(
            lambda _: _compute_live_rows(
                warehouse, live_table, facts.read(version=version)
            ),
            batch=batch,
        )
    elif not is_append_only:
        # Windows can span midnight, so also recompute the previous date and read the following one.
        stale_dates = changed_dates | {day - DAY for day in changed_dates}
        recomputed = _compute_live_rows(
            warehouse,
            live_table,
            facts.read(stale_dates | {day + DAY for day in stale_dates}, version),
        )
        live_table.rewrite(
            lambda _: recomputed.filter(
                utc_date(live_table.spec.divided_by).isin(stale_dates)
            ),
            stale_dates,
            batch=batch,
        )
    elif changed_dates and live_table.spec is LIVE_SUMMARY:
        changed_hours = (
            facts.read_since(last_version, version)
            .select(hour_start("detected_at").alias("hour_bucket"))
            .distinct()
        )
        (min_hour_micros,) = changed_hours.select(
            F.min(unix_micros("hour_bucket"))
        ).first()
        recent_facts = facts.read(changed_dates, version).filter(
            col("detected_at") >= timestamp_micros(lit(min_hour_micros))
        )
        live_table.upsert(
            _compute_live_rows(warehouse, live_table, recent_facts).join(
                changed_hours, "hour_bucket", "left_semi"
            ),
            batch=batch,
        )
    elif changed_dates:
        partial_aggregates = _PARTIAL_AGGREGATORS[live_table.spec](
            facts.read_since(last_version, version)
        )
        append_partial_aggregates(
            live_table,
            partial_aggregates,
            MERGE_ON_READ_FUNCTIONS[live_table.spec],
            batch,
        )


def start_live_table_refresh(
    warehouse: Warehouse, spec: TableSpec, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Run ``refresh_live_table`` on every trigger. Progress is tracked in the table, not the checkpoint."""
    live_table = warehouse.table(spec)
    rate_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    checkpoint = str(temp_folder(warehouse.spark, "ticks"))
    return start_foreach_batch(
        rate_stream,
        lambda *_: refresh_live_table(warehouse, live_table),
        checkpoint,
        trigger,
    )
