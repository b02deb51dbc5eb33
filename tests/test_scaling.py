"""Tests for optimizations on large and skewed tables, limited to what query plans and small runs can verify."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from framelytics.operators.scans import max_before, sum_before
from framelytics.operators.skew import doubly_salted_join, salted_join
from framelytics.operators.summary import refresh_summary
from framelytics.plans import models, scenes
from framelytics.runtime import session_settings, ensure_image_parallelism
from framelytics.sources.tables import Period
from framelytics.streaming.unscored import find_unscored_messages
from tests.building import NOW, make_timestamp, dim_class, make_fact, facts
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_summary_refresh_prunes_partitions_and_pushes_down_cutoff(
    spark, warehouse, plan_of
):
    warehouse.facts.append(facts(spark, [make_fact(1)]))
    recent_df = Period(make_timestamp("16:00")).prune(warehouse.facts.read())
    plan = plan_of(
        refresh_summary(
            warehouse.summary.read(),
            recent_df,
            dim_class(spark),
            NOW,
            make_timestamp("16:00"),
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-03-17", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(detected_at", plan)


@pytest.mark.parametrize(
    "query",
    [
        models.suppress_overlaps,
        models.frame_stats,
        models.match_annotations,
        models.compare_models,
    ],
    ids=lambda query: query.__name__,
)
def test_non_max_suppression_runs_once_without_python_udfs(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("array_sort(") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_person_vehicle_overlaps_uses_equi_join(spark, data_dir, plan_of):
    assert not re.search(
        "NestedLoop|Cartesian", plan_of(scenes.person_vehicle_overlaps(spark, data_dir))
    )


def test_large_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    single_day_df = spark.range(200_000, numPartitions=8).selectExpr(
        "timestamp_millis(id) AS detected_at"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        warehouse.facts.append(single_day_df, assign_ids=True)
    stored_df = warehouse.facts.read()
    assert (
        len(stored_df.inputFiles()) >= 4
        and stored_df.select("detection_id").distinct().count() == 200_000
    )


def test_unscored_messages_use_aqe_skew_join_for_hot_frame_id(spark, plan_of):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "timestamp_seconds(0) AS time", "id"
    )
    messages_df = df.selectExpr(
        "if(id % 10 = 0, string(id), 'stuck') AS frame_id", "time AS appended_at", "id"
    )
    calls_df = df.selectExpr(
        "if(id % 10 = 0, 'stuck', string(id)) AS frame_id", "time AS scored_at"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        unscored_df = find_unscored_messages(messages_df, calls_df)
        assert len(unscored_df.collect()) == 20_000
    assert "skew=true" in plan_of(unscored_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_keys(spark, how):
    left_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(20_000).selectExpr("id div 2 AS key", "id AS partner")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(left_df, right_df, ["key"], "id", how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            left_df.join(right_df, "key", how)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_doubly_salted_join_returns_each_pair_once(spark):
    ids_df = spark.range(2_000)
    left_df = ids_df.selectExpr(
        "id AS a", "CASE WHEN id < 600 THEN 0 WHEN id < 1800 THEN 1 ELSE id END AS key"
    )
    right_df = ids_df.selectExpr(
        "id AS b", "CASE WHEN id > 1400 THEN 0 WHEN id > 9 THEN 1999 ELSE id END AS key"
    )
    joined_df = doubly_salted_join(left_df, right_df, ["key"], "a", "b")
    checksum_exprs = ("count(*)", "sum(hash(a, b))")
    assert joined_df.columns == ["key", "a", "b"]
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == left_df.join(right_df, "key").selectExpr(*checksum_exprs).first()
    )


def test_running_totals_over_sparse_keys(spark):
    df = spark.range(500, numPartitions=3).selectExpr(
        "(499 - id) * 1000 AS key", "id * 37 % 101 AS value"
    )
    values = [value for _, value in collect_sorted_tuples(df)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prefix_sums, prefix_maxima = (
            collect_sorted_tuples(scan(df, ["key"], "value", "before"))
            for scan in (sum_before, max_before)
        )
    assert [row[2] for row in prefix_sums] == [sum(values[:n]) for n in range(500)]
    assert [row[2] for row in prefix_maxima] == [
        max(values[:n], default=None) for n in range(500)
    ]


def test_ensure_image_parallelism_never_reduces_partition_count(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert ensure_image_parallelism(df) is df
