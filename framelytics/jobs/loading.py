"""Idempotent bulk loads. Each can be rerun, even after a partial failure, without creating duplicates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    postprocess_boxes,
)
from framelytics.functions.times import as_utc
from framelytics.operators.detections import (
    explode_frames_outer,
    flatten_box_rows,
    validate_calls,
    to_facts,
)
from framelytics.operators.quality import screen_facts
from framelytics.runtime import run_concurrently, materialized, numbered
from framelytics.schemas import (
    CURRENT_BOXES,
    FACT_COLUMNS,
    REJECTED_CALLS,
    REJECTED_DETECTIONS,
)
from framelytics.sources.tables import Table
from framelytics.sources.warehouse import Warehouse


def load_model_outputs(
    warehouse: Warehouse,
    calls: DataFrame,
    vocabulary: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Load the post-processed boxes of recorded model calls as facts, atomically per call.

    Invalid calls are appended to ``rejected_calls``. Each table skips the calls it already contains.
    """
    facts = warehouse.facts
    rejected = warehouse.table(REJECTED_CALLS)
    validated = validate_calls(
        calls, vocabulary, warehouse.dim_source.read(), thresholds
    )
    if facts.has_files():
        loaded_call_ids = (
            facts.read(facts.dates_of(calls)).select("call_id").dropna().distinct()
        )
        validated = validated.join(loaded_call_ids, "call_id", "left_anti")
    exploded = explode_frames_outer(validated, postprocess_boxes("boxes", thresholds))
    pruned = exploded.withColumn("boxes", expr("if(reason IS NULL, NULL, boxes)"))
    with numbered(pruned, fact_no="box IS NOT NULL") as (numbered_rows, n_facts):
        invalid_calls = numbered_rows.filter("reason IS NOT NULL").join(
            rejected.read(), "call_id", "left_anti"
        )
        new_facts = to_facts(
            flatten_box_rows(numbered_rows), vocabulary, warehouse.dim_class.read()
        )
        run_concurrently(
            warehouse.spark,
            lambda: rejected.append(invalid_calls),
            lambda: facts.append(facts.with_new_ids(new_facts, n_facts, "fact_no")),
        )


def load_staged_detections(
    warehouse: Warehouse, staged: DataFrame, now: datetime | None = None
) -> None:
    """Insert the staged facts that pass validation and have a new id. Existing rows are never overwritten.

    Exact duplicates are inserted once. Invalid rows, and conflicting rows that share the same new
    id, are appended to ``rejected_detections``.
    """
    rejected = warehouse.table(REJECTED_DETECTIONS)
    staged = staged.select(*FACT_COLUMNS)
    validated = screen_facts(
        staged, warehouse.dim_class.read(), warehouse.dim_source.read(), as_utc(now)
    )
    valid_facts = validated.filter(col("reason").isNull())

    # Ids increase over time, so Parquet min/max statistics skip existing facts outside the staged id range.
    id_range = staged.agg(F.min("detection_id"), F.max("detection_id")).first()
    expected_version = warehouse.facts.version()
    existing_facts = warehouse.facts.read().filter(
        col("detection_id").between(*id_range)
    )
    row_struct = struct(*FACT_COLUMNS)
    candidates = (
        valid_facts.groupBy("detection_id")
        .agg(
            F.min(row_struct).alias("row"),
            (F.min(row_struct) != F.max(row_struct)).alias("contested"),
        )
        .join(existing_facts, "detection_id", "left_anti")
    )
    with materialized(candidates) as new_ids:
        new_facts = new_ids.filter("NOT contested").select("row.*")
        conflicts = valid_facts.join(
            new_ids.filter("contested"), "detection_id", "left_semi"
        )
        rejects = validated.filter(col("reason").isNotNull()).unionByName(
            conflicts.withColumn("reason", lit("detection_id_contested"))
        )
        existing_rejects = rejected.read().select(row_struct.alias("row")).distinct()
        run_concurrently(
            warehouse.spark,
            lambda: rejected.append(
                rejects.withColumn("row", row_struct).join(
                    existing_rejects, "row", "left_anti"
                )
            ),
            lambda: warehouse.facts.append(new_facts, only_at_version=expected_version),
        )


def _get_latest_per_frame(results: DataFrame) -> DataFrame:
    latest = max_by(
        struct("scored_at", "call_id", "model_name", "boxes"),
        struct("scored_at", "call_id"),
    )
    return (
        results.groupBy("frame_id")
        .agg(latest.alias("newest"))
        .select("frame_id", "newest.*")
    )


def upsert_rescored_frames(
    target: Table, calls: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Upsert calls into a ``CURRENT_BOXES`` table, keeping the latest successful call for each frame.

    Existing frames are compared on key columns only, and only date partitions with a superseded row are rewritten.
    """
    valid_calls = calls.filter(col("frame_id").isNotNull() & col("boxes").isNotNull())
    results = valid_calls.withColumn(
        "boxes", expr(postprocess_boxes("boxes", thresholds))
    ).select(*CURRENT_BOXES.columns)
    sort_key = struct("scored_at", "call_id")
    joined = _get_latest_per_frame(results).join(
        target.read().select("frame_id", sort_key.alias("held")), "frame_id", "left"
    )
    with materialized(
        joined.filter(col("held").isNull() | (sort_key > col("held")))
    ) as changes:
        dates = target.dates_of(
            changes.filter("held IS NOT NULL").select("held.scored_at")
        )
        upserts = changes.drop("held")
        target.rewrite(
            lambda existing: existing.join(
                upserts, "frame_id", "left_anti"
            ).unionByName(upserts),
            dates,
        )
