"""Tests for table storage: atomic writes, ID assignment, micro-batch replay and concurrent writers."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from framelytics.jobs.maintenance import compact
from framelytics.runtime import run_concurrently, numbered
from framelytics.sources.tables import MicroBatch, ConcurrentWriteError, Period
from framelytics.sources.warehouse import Warehouse
from framelytics.streaming.batches import AVAILABLE_NOW, start_foreach_batch
from tests.building import make_timestamp, make_fact, facts
from tests.comparing import collect_sorted_tuples


def ids(df):
    return [
        detection_id for (detection_id,) in collect_sorted_tuples(df, "detection_id")
    ]


def reopen_fact_table(warehouse):
    """Open a new handle to the fact table to simulate access from another process."""
    return Warehouse(warehouse.spark, warehouse.location).facts


@pytest.fixture
def table(spark, warehouse):
    warehouse.facts.append(
        facts(
            spark,
            [
                make_fact(1, make_timestamp("23:59:59.999999", 16)),
                make_fact(2, make_timestamp("00:00")),
            ],
        )
    )
    return warehouse.facts


def test_missing_table_reads_as_empty_df_with_schema(warehouse):
    assert not warehouse.summary.exists()
    assert warehouse.summary.read().dtypes == [
        *warehouse.summary.spec.columns.items(),
        ("event_date", "date"),
    ]
    assert warehouse.summary.read().count() == 0


def test_read_prunes_partitions_by_utc_date(table):
    df = table.read(Period(make_timestamp("12:00")))
    assert collect_sorted_tuples(df, "detection_id", "event_date") == [
        (2, date(2025, 3, 17))
    ]
    assert all("event_date=2025-03-17" in file for file in df.inputFiles())


def test_rewrite_does_not_affect_other_partitions_or_existing_readers(table, warehouse):
    snapshot_df = table.read()
    table.rewrite(lambda df: df.limit(0), {date(2025, 3, 17)})
    assert ids(reopen_fact_table(warehouse).read()) == [1]
    assert ids(snapshot_df) == [1, 2]


def test_failed_write_leaves_no_orphan_files(table, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(PySparkException):
        table.rewrite(
            lambda df: df.withColumn(
                "frame_id", raise_error("disk full").cast("string")
            )
        )
    with pytest.raises(ValueError, match="must not be null"):
        table.append(facts(table.spark, [make_fact(3, None)]))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_failed_audit_aborts_rewrite(table):
    def fail_audit(old_df, new_df):
        raise RuntimeError(f"{old_df.count()} became {new_df.count()}")

    with pytest.raises(RuntimeError, match="2 became 1"):
        table.rewrite(lambda df: df.limit(1), audit=fail_audit)
    assert ids(table.read()) == [1, 2]


def test_micro_batch_append_is_idempotent_per_stream(spark, table, warehouse):
    for stream in ("a", "a", "b"):
        reopen_fact_table(warehouse).append(
            facts(spark, [make_fact(None)]),
            assign_ids=True,
            batch=MicroBatch(stream, 0),
        )
    assert ids(table.read()) == [1, 2, 3, 4]


def test_new_ids_exceed_attached_and_deleted_ids(spark, warehouse, tmp_path):
    facts(spark, [make_fact(70)]).write.parquet(str(tmp_path / "old"))
    table = warehouse.facts.attach(str(tmp_path / "old")).attach(str(tmp_path / "old"))
    table.append(facts(spark, [make_fact(None)]), assign_ids=True)
    assert ids(table.read()) == [70, 71]
    table.rewrite(lambda df: df.limit(0))
    table.append(facts(spark, [make_fact(None)]), assign_ids=True)
    assert ids(table.read()) == [72]
    assert ids(spark.read.parquet(str(tmp_path / "old"))) == [70]


def test_rewrite_preserves_concurrently_appended_rows(spark, table, warehouse):
    def filter_with_concurrent_append(df):
        reopen_fact_table(warehouse).append(facts(spark, [make_fact(3)]))
        return df.filter("detection_id > 1")

    table.rewrite(filter_with_concurrent_append)
    assert ids(table.read()) == [2, 3]


def test_conflicting_rewrites_fail_on_second_commit(table, warehouse):
    def inject_concurrent_rewrite(df):
        reopen_fact_table(warehouse).rewrite(
            lambda other_df: other_df.filter("detection_id = 2")
        )
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(inject_concurrent_rewrite)
    assert ids(table.read()) == [2]


def test_concurrent_writers_get_unique_ids_without_retrying(spark, table, warehouse):
    def reset_ids_with_concurrent_append(df):
        reopen_fact_table(warehouse).append(
            facts(spark, [make_fact(None)]), assign_ids=True
        )
        return df.withColumn("detection_id", lit(None))

    table.rewrite(reset_ids_with_concurrent_append, assign_ids=True)
    assert ids(table.read()) == [3, 4, 5]


def test_concurrent_rewrites_of_empty_partition_conflict(spark, table, warehouse):
    df = facts(spark, [make_fact(3, make_timestamp("10:00", 1))])
    dates = {date(2025, 3, 1)}

    def inject_concurrent_rewrite(_):
        reopen_fact_table(warehouse).rewrite(lambda _: df, dates)
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(inject_concurrent_rewrite, dates)


def test_assigned_ids_are_contiguous_across_partitions(spark, table):
    df = (
        spark.range(900, numPartitions=9)
        .filter("id % 300 >= 100")
        .selectExpr("timestamp_seconds(id) AS detected_at")
    )
    for _ in range(2):
        table.append(df, assign_ids=True)
    assert ids(table.read()) == list(range(1, 1203))


def test_single_staging_write_assigns_contiguous_row_numbers_per_condition(spark):
    with numbered(
        spark.range(90, numPartitions=4), even="id % 2 = 0", late="id >= 60"
    ) as (numbered_df, *counts):
        assert counts == [45, 30]
        assert collect_sorted_tuples(numbered_df) == [
            (n, None if n % 2 else n // 2, n - 60 if n >= 60 else None)
            for n in range(90)
        ]


def test_append_manifest_size_is_independent_of_table_size(
    spark, table, warehouse, tmp_path
):
    for n in range(3, 10):
        table.append(facts(spark, [make_fact(n)]))
    second_size, last_size = (
        next(tmp_path.rglob(f"version={n}/_manifest.json")).stat().st_size
        for n in (2, 8)
    )
    assert last_size == second_size
    assert ids(reopen_fact_table(warehouse).read()) == list(range(1, 10))
    assert ids(table.read(version=3)) == [1, 2, 3, 4]


def test_conditional_append_rejects_stale_version(spark, table):
    expected_version = table.version()
    table.append(facts(spark, [make_fact(3)]), only_at_version=expected_version)
    with pytest.raises(ConcurrentWriteError):
        table.append(facts(spark, [make_fact(3)]), only_at_version=expected_version)
    assert ids(table.read()) == [1, 2, 3]


def test_stream_reads_appends_and_ignores_compactions(spark, table, tmp_path):
    seen_ids = []

    def process_available_batches():
        checkpoint_dir = str(tmp_path / "progress")
        query = start_foreach_batch(
            table.stream(),
            lambda batch_df, _: seen_ids.extend(ids(batch_df)),
            checkpoint_dir,
            AVAILABLE_NOW,
        )
        query.awaitTermination()

    process_available_batches()
    table.append(facts(spark, [make_fact(3)]))
    compact(table)
    process_available_batches()
    assert seen_ids == [1, 2, 3]
    assert len(table.read().inputFiles()) == 2


def test_unused_folders_are_unreferenced_by_retained_versions(spark, table):
    table.rewrite(lambda df: df, {date(2025, 3, 17)})
    table.append(facts(spark, [make_fact(3)]))
    assert table.unused_folders(keep_versions=3) == []
    assert table.unused_folders(keep_versions=2) == [
        f"{table.location}/version=1/change=append/event_date=2025-03-17"
    ]


def test_concurrent_appends_all_commit(spark, table, warehouse):
    run_concurrently(
        spark,
        *(
            partial(reopen_fact_table(warehouse).append, facts(spark, [make_fact(n)]))
            for n in range(3, 9)
        ),
    )
    assert ids(table.read()) == list(range(1, 9))
