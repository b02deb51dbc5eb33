"""Tests for quarantining and archiving facts, including recovery from an interrupted run."""

import pytest

from framelytics import schemas
from framelytics.jobs import retention
from framelytics.plans import warehouse as plans
from framelytics.plans import warehouse_sql
from tests.building import make_timestamp, dim_class, make_fact, facts, make_df
from tests.comparing import assert_matches_sql, collect_sorted_tuples


def run_with_failing_fact_write(warehouse, monkeypatch, job, *args):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.facts, "_write", lambda *_: 1 / 0)
        job(warehouse, *args)


def test_summary_covers_archived_hours_including_late_arriving_facts(
    spark, warehouse, monkeypatch
):
    archive_table = warehouse.table(schemas.ARCHIVED_FACTS)
    cutoff = make_timestamp("10:30", 2)
    warehouse.dim_class.append(dim_class(spark))
    stale_rows = [
        {
            "summary_id": day,
            "hour_bucket": make_timestamp("10:00", day),
            "total_count": 99,
        }
        for day in (1, 2)
    ]
    warehouse.summary.append(make_df(spark, schemas.DETECTION_SUMMARY, stale_rows))
    warehouse.facts.append(
        facts(
            spark,
            [
                make_fact(1, make_timestamp("10:00", 2)),
                make_fact(2, cutoff),
                make_fact(3),
            ],
        )
    )
    run_with_failing_fact_write(
        warehouse, monkeypatch, retention.archive_old_facts, archive_table, cutoff
    )
    retention.archive_old_facts(warehouse, archive_table, cutoff)
    warehouse.facts.append(facts(spark, [make_fact(4, make_timestamp("10:10", 2))]))
    retention.archive_old_facts(warehouse, archive_table, cutoff)
    assert collect_sorted_tuples(archive_table.read(), "detection_id") == [(1,), (4,)]
    assert collect_sorted_tuples(warehouse.facts.read(), "detection_id") == [(2,), (3,)]
    assert collect_sorted_tuples(
        warehouse.summary.read(), "hour_bucket", "total_count"
    ) == [(make_timestamp("10:00", 1), 99), (make_timestamp("10:00", 2), 3)]


def test_archiving_a_snapshot_matches_sql(spark, data_dir):
    assert_matches_sql(
        plans.archive_old_facts(spark, data_dir), warehouse_sql.ARCHIVED_HOURS, data_dir
    )
