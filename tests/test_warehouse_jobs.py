"""Tests for the warehouse setup, loading and maintenance jobs, including idempotency on reruns."""

from datetime import date

import pytest
from framelytics.jobs import loading, maintenance, setup
from framelytics.plans.warehouse import database_round_trip
from framelytics.sources.tables import Period
from tests.awkward import write_snapshot
from tests.building import (
    NOW,
    make_timestamp,
    make_box,
    make_model_call,
    calls,
    dim_class,
    dim_source,
    make_fact,
    facts,
    make_df,
    vocabulary,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def with_dimensions(spark, warehouse):
    warehouse.dim_class.append(dim_class(spark))
    warehouse.dim_source.append(dim_source(spark))
    return warehouse


def test_create_warehouse_creates_and_seeds_tables_idempotently(warehouse, tmp_path):
    setup.create_warehouse(warehouse, NOW)
    files_before = sorted(tmp_path.rglob("*"))
    setup.create_warehouse(warehouse, make_timestamp("23:00"))
    assert sorted(tmp_path.rglob("*")) == files_before
    assert all(table.exists() for table in warehouse.star_schema)
    assert collect_sorted_tuples(warehouse.sql("FROM dim_class")) == [
        (class_id, *seed) for class_id, seed in enumerate(setup.SEED_CLASSES.items(), 1)
    ]
    assert collect_sorted_tuples(warehouse.sql("FROM dim_source")) == [
        (1, "coco128-stream", NOW)
    ]


def test_new_dimension_members_get_ids_above_existing_max(spark, with_dimensions):
    calls_df = calls(
        spark,
        [
            make_model_call(
                1,
                [make_box(0, 0, 1, 1, 0.4, cls=2), make_box(0, 0, 1, 1, 0.39, cls=3)],
                stream_name="Gate",
            )
        ],
    )
    for _ in range(2):
        setup.register_classes(
            with_dimensions,
            calls_df,
            vocabulary(spark, ("person", "car", "Car", "faint")),
        )
        setup.register_sources(with_dimensions, calls_df, NOW)
    assert collect_sorted_tuples(with_dimensions.dim_class.read()) == [
        (1, "person", None),
        (2, "car", None),
        (3, "Car", None),
    ]
    assert collect_sorted_tuples(with_dimensions.dim_source.read())[2:] == [
        (3, "twice", None),
        (4, "Gate", NOW),
    ]


def test_fill_dim_time_preserves_existing_rows_and_ids(spark, warehouse):
    warehouse.facts.append(
        facts(
            spark,
            [
                make_fact(1, make_timestamp("23:30", 16)),
                make_fact(2, make_timestamp("23:30", 16)),
                make_fact(3, make_timestamp("01:00")),
            ],
        )
    )
    setup.fill_dim_time(
        warehouse, Period(make_timestamp("00:00", 16), make_timestamp("00:00"))
    )
    initial_rows = collect_sorted_tuples(warehouse.dim_time.read())
    assert [row[1:7] for row in initial_rows] == [
        (make_timestamp("23:30", 16), 23, 16, 3, 2025, "Sunday")
    ]
    setup.fill_dim_time(warehouse)
    assert collect_sorted_tuples(warehouse.dim_time.read())[:-1] == initial_rows


def test_model_calls_are_loaded_once_across_overlapping_batches(spark, with_dimensions):
    valid_boxes = [make_box(0, 0, 9, 9)]
    model_calls = [
        make_model_call(1, [*valid_boxes, make_box(0, 0, 9, 9, 0.1, cls=40)]),
        make_model_call(2, None),
        make_model_call(3, valid_boxes, frame_id=None),
        make_model_call(4, [*valid_boxes, make_box(0, 0, 9, 9, cls=40)]),
        make_model_call(5, valid_boxes, stream_name="twice"),
        make_model_call(6, valid_boxes, frame_id="frame-1"),
    ]
    for batch in (model_calls[:3], model_calls):
        loading.load_model_outputs(
            with_dimensions, calls(spark, batch), vocabulary(spark)
        )
    assert collect_sorted_tuples(
        with_dimensions.facts.read(), "detection_id", "call_id"
    ) == [(1, 1), (2, 6)]
    assert collect_sorted_tuples(
        with_dimensions.sql("SELECT call_id, reason FROM rejected_calls")
    ) == [
        (2, "call_failed"),
        (3, "bad_frame_id"),
        (4, "unknown_class"),
        (5, "ambiguous_source"),
    ]


def test_relink_facts_backfills_late_arriving_dimension_keys_unless_ambiguous(
    spark, warehouse
):
    model_calls = [
        make_model_call(1, [make_box(0, 0, 9, 9), make_box(0, 0, 9, 9, 0.5, cls=2)]),
        make_model_call(2, [make_box(0, 0, 9, 9, cls=1)], stream_name="twice"),
    ]
    loading.load_model_outputs(warehouse, calls(spark, model_calls), vocabulary(spark))
    warehouse.dim_class.append(dim_class(spark))
    warehouse.dim_source.append(dim_source(spark))
    maintenance.relink_facts(warehouse)
    version = warehouse.facts.version()
    maintenance.relink_facts(warehouse)
    assert warehouse.facts.version() == version
    assert collect_sorted_tuples(
        warehouse.facts.read(),
        "class_id",
        "source_id",
        "unregistered_class",
        "unregistered_stream",
    ) == [
        (None, 1, "trolley", None),
        (1, 1, None, None),
        (2, None, None, "twice"),
    ]


def test_staged_load_preserves_existing_rows_and_quarantines_invalid_rows(
    spark, with_dimensions
):
    with_dimensions.facts.append(facts(spark, [make_fact(1, confidence=0.9)]))
    well_formed_rows = [
        make_fact(1),
        make_fact(2, class_id=None),
        make_fact(2, class_id=None),
        make_fact(3),
        make_fact(3, confidence=0.6),
    ]
    invalid_rows = [
        make_fact(None),
        make_fact(4, make_timestamp("17:06")),
        make_fact(5, source_id=9),
        make_fact(2, frame_id="x" * 101),
    ]
    for _ in range(2):
        loading.load_staged_detections(
            with_dimensions, facts(spark, well_formed_rows + invalid_rows), NOW
        )
    assert collect_sorted_tuples(
        with_dimensions.facts.read(), "detection_id", "confidence"
    ) == [(1, 0.9), (2, 0.5)]
    assert collect_sorted_tuples(
        with_dimensions.sql("SELECT detection_id, reason FROM rejected_detections")
    ) == [
        (None, "detection_id_null"),
        (2, "frame_id_too_long"),
        *[(3, "detection_id_contested")] * 2,
        (4, "detected_at_future"),
        (5, "source_id_missing"),
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_upsert_keeps_latest_call_regardless_of_load_order(spark, warehouse, order):
    def make_scored_call(call_id, frame_id, day, *boxes):
        return make_model_call(
            call_id,
            list(boxes),
            frame_id=frame_id,
            scored_at=make_timestamp("10:00", day),
        )

    box_a = make_box(0, 0, 9, 9)
    box_b = make_box(20, 0, 29, 9)
    batches = [
        [
            make_scored_call(9, "rescored", 1, box_a, box_b),
            make_scored_call(8, "emptied", 1, box_a),
            make_scored_call(7, "untouched", 1, box_a),
        ],
        [make_scored_call(1, "rescored", 2, box_a), make_scored_call(2, "emptied", 2)],
    ]
    current_boxes_table = warehouse.table(loading.CURRENT_BOXES)
    for batch_index in order:
        loading.upsert_rescored_frames(
            current_boxes_table, calls(spark, batches[batch_index])
        )
    latest_calls_df = current_boxes_table.read().selectExpr(
        "frame_id", "call_id", "size(boxes)"
    )
    assert collect_sorted_tuples(latest_calls_df) == [
        ("emptied", 2, 0),
        ("rescored", 1, 1),
        ("untouched", 7, 1),
    ]


def test_deduplication_keeps_first_record_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    duplicates = [
        make_fact(
            detection_id, make_timestamp("10:00", day), frame_id="resent", class_id=None
        )
        for detection_id, day in ((5, 1), (6, 2), (7, 2))
    ]
    warehouse.facts.append(
        facts(
            spark,
            [*duplicates, make_fact(8, make_timestamp("10:00", 2), frame_id="resent")],
        )
    )
    unaffected_files = warehouse.facts.read({date(2025, 3, 1)}).inputFiles()
    removed_df = maintenance.deduplicate_detections(warehouse.facts)
    assert collect_sorted_tuples(removed_df, "detection_id", "kept_detection_id") == [
        (6, 5),
        (7, 5),
    ]
    assert collect_sorted_tuples(warehouse.facts.read(), "detection_id") == [(5,), (8,)]
    assert warehouse.facts.read({date(2025, 3, 1)}).inputFiles() == unaffected_files
    assert maintenance.deduplicate_detections(warehouse.facts).isEmpty()


def test_compaction_merges_files_in_date_range_and_preserves_rows(spark, warehouse):
    for i in range(3):
        warehouse.facts.append(
            facts(
                spark,
                [
                    make_fact(i, make_timestamp("10:00", 1)),
                    make_fact(10 + i, make_timestamp("10:00", 2), source_id=None),
                ],
            )
        )
    rows_before = collect_sorted_tuples(warehouse.facts.read())
    maintenance.compact(warehouse.facts, Period(make_timestamp("00:00", 2)))
    assert collect_sorted_tuples(warehouse.facts.read()) == rows_before
    file_counts = collect_sorted_tuples(
        maintenance.describe_partitions(warehouse.facts), "event_date", "n_files"
    )
    assert file_counts == [(date(2025, 3, 1), 3), (date(2025, 3, 2), 1)]
