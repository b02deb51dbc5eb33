"""Jobs that move facts out of the fact table. Each can be interrupted and rerun without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from framelytics.functions.times import as_utc, hour_start, timestamp_literal
from framelytics.operators.quality import gate_fault
from framelytics.operators.summary import hourly_class_summary
from framelytics.runtime import materialize
from framelytics.sources.tables import MicroBatch, Table
from framelytics.sources.warehouse import Warehouse


def _move_facts(
    facts: Table,
    target: Table,
    build_reason: Callable[[], Column],
    before_delete: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Move facts with a non-null reason to ``target``.

    ``before_delete`` receives the moved rows and the rows retained on the same dates.

    Copied rows are tagged with a move number, which the fact table commits when it deletes the originals.
    Rows with an uncommitted move number come from an interrupted run and are rolled back first.
    """
    name = f"move to {target.spec.name}"
    move = MicroBatch(name, facts.last_batch(name) + 1)
    uncommitted = target.read().filter(col("move_no") == move.number)
    if not uncommitted.isEmpty():
        target.rewrite(
            lambda df: df.filter(col("move_no") != move.number),
            target.dates_of(uncommitted),
        )

    def copy_and_filter(stored: DataFrame) -> DataFrame:
        # The snapshot is taken before the clock is read, so a concurrently written batch does not look future-dated.
        reason = build_reason()
        moved = stored.filter(reason.isNotNull())
        retained = stored.filter(reason.isNull())
        target.append(
            moved.withColumns({"reason": reason, "move_no": lit(move.number)})
        )
        if before_delete:
            before_delete(moved, retained)
        return retained

    if dates := facts.dates_of(facts.read().filter(build_reason().isNotNull())):
        facts.rewrite(copy_and_filter, dates, batch=move)


def quarantine_invalid_facts(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Move facts that fail the quality gate to ``quarantined_facts`` with the reason, so they do not block roll-ups."""
    _move_facts(
        warehouse.facts, warehouse.quarantined_facts, lambda: gate_fault(as_utc(now))
    )


def archive_old_facts(
    warehouse: Warehouse, archive: Table, cutoff: datetime, now: datetime | None = None
) -> None:
    """Move facts older than ``cutoff`` to an ``ARCHIVED_FACTS`` table dedicated to this warehouse.

    The summary of each affected hour is first recomputed from both archived and retained facts. Do not
    backfill these hours afterwards, because a backfill reads only the fact table.
    """

    def refresh_summary(moved: DataFrame, retained: DataFrame) -> None:
        hours = materialize(
            moved.select(hour_start("detected_at").alias("hour_bucket")).distinct()
        )
        dates = warehouse.summary.dates_of(hours)
        facts = retained.union(archive.read(dates).select(*retained.columns))
        recomputed = hourly_class_summary(facts, warehouse.dim_class.read()).join(
            hours, "hour_bucket", "left_semi"
        )

        def replace_hours(stored: DataFrame) -> DataFrame:
            updates = recomputed.withColumn(
                "computed_at", timestamp_literal(as_utc(now))
            )
            return stored.join(hours, "hour_bucket", "left_anti").unionByName(
                updates, allowMissingColumns=True
            )

        warehouse.summary.rewrite(replace_hours, dates, assign_ids=True)

    _move_facts(
        warehouse.facts,
        archive,
        lambda: when(col("detected_at") < timestamp_literal(cutoff), "old"),
        refresh_summary,
    )
