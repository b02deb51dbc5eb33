"""Tests for tables maintained by streaming queries: late data, restarts and replayed batches.

Each step restarts the query and replays the last micro-batch, as if the stream had failed
just before committing it to the checkpoint.
"""

import pytest

from framelytics import schemas
from framelytics.jobs import maintenance
from framelytics.operators.detectors import BrightChannelDetector
from framelytics.operators.visits import presence_sessions
from framelytics.operators.windows import add_up_windows, window_sums
from framelytics.sources.folders import watch_folder
from framelytics.sources.tables import MicroBatch, Period, Table
from framelytics.streaming import aggregates, following, pictures, unique, unscored
from framelytics.streaming.batches import AVAILABLE_NOW
from tests.building import (
    ABSENT,
    RED_SQUARE,
    make_timestamp,
    make_box,
    make_model_call,
    dim_class,
    make_fact,
    make_df,
    make_payload,
    make_topic_record,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def restart(tmp_path):
    """Provide a function that runs ``start_query(*args, checkpoint, trigger)`` to completion, then deletes its last checkpoint commit."""
    checkpoint = tmp_path / "checkpoint"

    def run_and_delete_last_commit(start_query, *args):
        start_query(*args, str(checkpoint), AVAILABLE_NOW).awaitTermination()
        last_batch_id = max(
            int(commit.name) for commit in (checkpoint / "commits").glob("[0-9]*")
        )
        (checkpoint / "commits" / str(last_batch_id)).unlink()
        (checkpoint / "commits" / f".{last_batch_id}.crc").unlink()

    return run_and_delete_last_commit


def add(table, *rows):
    table.append(make_df(table.spark, table.spec, rows))
    return table.stream()


def test_late_fact_updates_its_event_time_hour(spark, warehouse, restart):
    summary = warehouse.table(schemas.LIVE_SUMMARY)
    warehouse.dim_class.append(dim_class(spark))
    for rows in (
        [
            make_fact(1, make_timestamp("09:00", 1)),
            make_fact(2, make_timestamp("10:00")),
        ],
        [make_fact(3, make_timestamp("09:59:59", 1), confidence=0.5001)],
    ):
        restart(
            aggregates.start_hourly_summary,
            add(warehouse.facts, *rows),
            warehouse.dim_class,
            summary,
        )
    assert collect_sorted_tuples(summary.read(), *summary.spec.columns) == [
        (make_timestamp("09:00", 1), "person", 2, 0.5001),
        (make_timestamp("10:00"), "person", 1, 0.5),
    ]


def test_sliding_windows_aggregate_across_batches_and_midnight(warehouse, restart):
    counts = warehouse.table(schemas.SLIDING_COUNTS)
    for row in (
        make_fact(1, make_timestamp("00:00"), source_id=None),
        make_fact(2, make_timestamp("23:59:59", 16), source_id=None, confidence=1.0),
    ):
        restart(aggregates.start_sliding_counts, add(warehouse.facts, row), counts)
    assert collect_sorted_tuples(
        add_up_windows(counts.read()), "window_start", "total", "avg_confidence"
    ) == [
        (make_timestamp("23:45", 16), 1, 1.0),
        (make_timestamp("23:50", 16), 2, 0.75),
        (make_timestamp("23:55", 16), 2, 0.75),
        (make_timestamp("00:00"), 1, 0.5),
    ]


def test_batches_append_partial_aggregates_until_compaction(spark, warehouse):
    counts = warehouse.table(schemas.SLIDING_COUNTS)
    totals_after_batch = []
    sums_df = window_sums(
        make_df(
            spark, schemas.DETECTION_EVENTS, [make_fact(1, make_timestamp("09:00"))]
        )
    )
    for batch_id in (0, 1, 2, 2):
        aggregates.append_partial_aggregates(
            counts,
            sums_df,
            add_up_windows,
            MicroBatch("stream", batch_id),
            fold_every=3,
        )
        totals_after_batch.append(
            [total for (total,) in collect_sorted_tuples(counts.read(), "total")]
        )
    assert totals_after_batch == [[1] * 3, [1] * 6, [3] * 3, [3] * 3]


def test_late_fact_merges_two_sessions_across_midnight(warehouse, restart):
    visits = warehouse.table(schemas.DAILY_VISITS)
    separate_session_facts = [
        make_fact(1, make_timestamp("23:59:20", 16)),
        make_fact(2, make_timestamp("00:00:20")),
        make_fact(3, make_timestamp("00:00:50.000001")),
    ]
    for rows in (
        separate_session_facts,
        [make_fact(4, make_timestamp("23:59:50", 16), confidence=0.9)],
    ):
        restart(aggregates.start_presence_sessions, add(warehouse.facts, *rows), visits)
    assert collect_sorted_tuples(presence_sessions(visits.read())) == [
        (1, 1, make_timestamp("23:59:20", 16), make_timestamp("00:00:20"), 3, 0.9),
        (
            1,
            1,
            make_timestamp("00:00:50.000001"),
            make_timestamp("00:00:50.000001"),
            1,
            0.5,
        ),
    ]


def test_late_call_is_counted_without_overwriting_latest_status(warehouse, restart):
    calls = warehouse.table(schemas.MODEL_OUTPUTS)
    status = warehouse.table(schemas.CAMERA_STATUS)
    for row in (
        make_model_call(1, [make_box(0, 0, 9, 9)] * 2),
        make_model_call(2, None, detected_at=make_timestamp("08:00")),
    ):
        restart(aggregates.start_camera_status, add(calls, row), status)
    assert collect_sorted_tuples(status.read()) == [
        ("gate", 2, 1, make_timestamp("17:05"), "frame-1", 10.0, 1)
    ]


def test_deduplicates_frame_ids_within_and_across_batches(warehouse, restart):
    topic = warehouse.table(schemas.RAW_FRAMES)
    unique_frames = warehouse.table(schemas.UNIQUE_FRAMES)
    unidentified_frames = warehouse.table(schemas.UNIDENTIFIED_FRAMES)
    payload = make_payload(frame_id="a")
    other_payload = make_payload(frame_id="A")
    no_id_payload = make_payload(frame_id=ABSENT)
    first_batch = [
        make_topic_record(1, payload, make_timestamp("10:01")),
        make_topic_record(2, payload, make_timestamp("10:00")),
        make_topic_record(3, no_id_payload),
        make_topic_record(4, None),
    ]
    for rows in (
        first_batch,
        [
            make_topic_record(5, payload, make_timestamp("09:00", 1)),
            make_topic_record(6, other_payload),
        ],
    ):
        restart(
            unique.start_unique_frames,
            add(topic, *rows),
            unique_frames,
            unidentified_frames,
        )
    assert collect_sorted_tuples(unique_frames.read(), "msg_offset", "payload") == [
        (2, payload),
        (6, other_payload),
    ]
    assert collect_sorted_tuples(
        unidentified_frames.read(), "msg_offset", "payload"
    ) == [(3, no_id_payload), (4, None)]


def test_calls_match_messages_regardless_of_arrival_order(warehouse, restart):
    topic = warehouse.table(schemas.RAW_FRAMES)
    calls = warehouse.table(schemas.MODEL_OUTPUTS)
    unscored_frames = warehouse.table(schemas.UNSCORED_FRAMES)
    scored_frames = warehouse.table(schemas.SCORED_FRAMES)

    def make_message(offset, frame_id):
        return make_topic_record(
            offset, make_payload(frame_id=frame_id), make_timestamp("23:55", 16)
        )

    def make_call(frame_id, scored_at, boxes=()):
        return make_model_call(0, boxes, frame_id=frame_id, scored_at=scored_at)

    later_calls = [
        make_call("in time", make_timestamp("00:05")),
        make_call("late", make_timestamp("00:05:00.000001")),
    ]
    steps = [
        (
            [
                make_message(1, "in time"),
                make_message(2, "late"),
                make_message(3, "failed"),
            ],
            [make_call("known", make_timestamp("23:55", 16))],
        ),
        (
            [make_message(4, "known"), make_message(5, "never")],
            [*later_calls, make_call("failed", make_timestamp("00:00"), None)],
        ),
    ]
    for messages, model_calls in steps:
        successful_calls_df = unscored.get_successful_calls(add(calls, *model_calls))
        restart(
            unscored.start_unscored_frames,
            add(topic, *messages),
            successful_calls_df,
            unscored_frames,
            scored_frames,
        )
    assert collect_sorted_tuples(unscored_frames.read(), "msg_offset", "frame_id") == [
        (2, "late"),
        (3, "failed"),
        (5, "never"),
    ]


def test_each_image_in_watched_folder_is_scored_once(
    spark, warehouse, restart, tmp_path
):
    input_dir = tmp_path / "inbox"
    results = warehouse.table(schemas.SCORED_PICTURES)
    input_dir.mkdir()
    for name, content in (("a (1).jpg", RED_SQUARE), ("b.jpg", b"junk")):
        (input_dir / name).write_bytes(content)
        restart(
            pictures.start_picture_scoring,
            watch_folder(spark, input_dir),
            BrightChannelDetector(),
            results,
        )
    scored_rows = collect_sorted_tuples(
        results.read(), "filename", "status", "n_detections"
    )
    assert scored_rows == [("a (1).jpg", "ok", 1), ("b.jpg", "bad_image", None)]


@pytest.mark.parametrize("spec", following.LIVE_TABLES, ids=lambda spec: spec.name)
def test_live_table_matches_full_rebuild_after_appends_and_maintenance(
    spark, warehouse, tmp_path, spec
):
    live_table = warehouse.table(spec)
    rebuilt_table = Table(spark, tmp_path / "fresh", spec)
    warehouse.dim_class.append(dim_class(spark))
    duplicate_facts = [
        make_fact(n, make_timestamp("00:01", 12), frame_id="resent") for n in (1, 2)
    ]
    steps = [
        lambda: add(
            warehouse.facts,
            *duplicate_facts,
            make_fact(3, make_timestamp("00:02", 13)),
            make_fact(4, make_timestamp("09:00")),
        ),
        lambda: maintenance.deduplicate_detections(warehouse.facts),
        lambda: add(
            warehouse.facts,
            make_fact(
                5, make_timestamp("08:00", 2), class_id=None, unregistered_class="car"
            ),
        ),
        lambda: maintenance.relink_facts(warehouse),
        lambda: maintenance.compact(warehouse.facts, Period(make_timestamp("00:00"))),
        lambda: add(warehouse.facts, make_fact(6, make_timestamp("09:00:10"))),
    ]
    for step in steps:
        step()
        following.refresh_live_table(warehouse, live_table)
    following.refresh_live_table(warehouse, rebuilt_table)
    actual_df = warehouse.sql(f"SELECT * FROM {spec.name}")
    assert (
        collect_sorted_tuples(actual_df, *spec.columns)
        == collect_sorted_tuples(rebuilt_table.read(), *spec.columns)
        != []
    )
