"""Tests for consumer startup, restarts and failure recovery."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from framelytics.jobs import maintenance, setup
from framelytics.operators.detections import frame_stats
from framelytics.operators.detectors import BrightChannelDetector
from framelytics.operators.dimensions import known_class_ranges
from framelytics.plans import replays
from framelytics.sources.topics import FolderTopic
from framelytics.streaming.batches import AVAILABLE_NOW
from framelytics.streaming.consumer import Consumer
from framelytics.streaming.replay import NO_DELAY, Recording, replay
from tests.building import (
    NOW,
    dim_source,
    draw_rectangles,
    make_payload,
    encode_png,
    make_topic_df,
    vocabulary,
)
from tests.comparing import collect_dicts, collect_sorted_tuples


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, tmp_path / "topics")


@pytest.fixture
def consumer(spark, warehouse):
    return Consumer(
        warehouse, BrightChannelDetector(), vocabulary(spark, ("person", "car"))
    )


def send_messages(topic, first_offset, *payloads):
    topic.messages.append(make_topic_df(topic.messages.spark, payloads, first_offset))


def drain_topic(consumer, topic, starting_offsets="earliest"):
    consumer.start(topic, starting_offsets, AVAILABLE_NOW).awaitTermination()


def test_dimensions_are_reloaded_and_frames_are_stored_atomically(
    consumer, topic, warehouse
):
    unknown_class_image = encode_png(
        draw_rectangles((0, 0, 5, 5, 0), (9, 9, 14, 14, 2))
    )
    send_messages(topic, 0, make_payload(), make_payload(unknown_class_image))
    drain_topic(consumer, topic)
    setup.seed_dim_class(warehouse, {"car": None, "person": "human"})
    setup.seed_dim_source(warehouse, ["gate"])
    send_messages(topic, 2, make_payload())
    drain_topic(consumer, topic)
    facts_df = warehouse.facts.read().drop("detection_id", "call_id", "event_date")
    assert collect_sorted_tuples(facts_df) == [
        ("frame", NOW, None, None, 1.0, 4, 6, 10, 10, 0, 0, 0, 0, "person", "gate"),
        ("frame", NOW, 2, 1, 1.0, 4, 6, 10, 10, 0, 2, 0, 0, None, None),
    ]
    rejected_rows = collect_sorted_tuples(
        warehouse.rejected_frames.read(), "msg_offset", "reason", "payload"
    )
    assert rejected_rows == [(1, "unknown_class", make_payload(unknown_class_image))]


@pytest.mark.parametrize(
    "failing", ["facts", "calls", "rejected_frames", "run_metrics"]
)
def test_partially_written_batch_completes_exactly_once(
    consumer, topic, warehouse, monkeypatch, failing
):
    send_messages(topic, 0, make_payload(), b"junk")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(getattr(warehouse, failing), "append", lambda *_, **__: 1 / 0)
        drain_topic(consumer, topic)
    drain_topic(consumer, topic)
    assert (
        collect_sorted_tuples(warehouse.facts.read(), "msg_offset")
        == collect_sorted_tuples(warehouse.calls.read(), "msg_offset")
        == [(0,)]
    )
    assert collect_sorted_tuples(warehouse.rejected_frames.read(), "msg_offset") == [
        (1,)
    ]
    assert collect_sorted_tuples(
        warehouse.run_metrics.read(), "run_name", "n_messages", "rows_written"
    ) == [("batch_0", 2, 1)]


def test_stored_batch_is_not_rescored(consumer, topic, warehouse, monkeypatch):
    send_messages(topic, 0, make_payload())
    with pytest.raises(StreamingQueryException):
        drain_topic(replace(consumer, on_stored=lambda _: 1 / 0), topic)
    versions = warehouse.facts.version(), warehouse.run_metrics.version()
    monkeypatch.setattr(Consumer, "score", lambda *_: 1 / 0)
    drain_topic(consumer, topic)
    drain_topic(consumer, topic)
    assert (warehouse.facts.version(), warehouse.run_metrics.version()) == versions


def test_checkpoint_overrides_starting_offsets(consumer, topic, warehouse):
    send_messages(topic, 0, make_payload(), b"junk")
    drain_topic(consumer, topic, "latest")
    assert not any(
        table.exists()
        for table in (warehouse.facts, warehouse.rejected_frames, warehouse.run_metrics)
    )
    send_messages(topic, 2, make_payload())
    drain_topic(consumer, topic, "latest")
    drain_topic(consumer, topic, "earliest")
    assert collect_sorted_tuples(warehouse.facts.read(), "msg_offset") == [(2,)]


def test_consumer_can_start_on_empty_topic(spark, consumer, topic, warehouse):
    query = consumer.start(topic, trigger=NO_DELAY)
    try:
        topic.publish(make_topic_df(spark, [make_payload()]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.facts.read(), "frame_id") == [("frame",)]


def test_metrics_skip_empty_batches_and_omit_latency_without_boxes(
    spark, consumer, warehouse
):
    replay_source = Recording(
        make_topic_df(spark, [make_payload(encode_png(draw_rectangles()))]), lit(0)
    )
    replay_source.add_idle_part()
    query = consumer.start(replay_source, trigger=NO_DELAY)
    replay(query, replay_source)
    assert 1 in [progress.batchId for progress in query.recentProgress]
    columns = (
        "run_name",
        "frames_scored",
        "rows_written",
        "avg_latency_ms",
        "legacy_latency_ms",
        "iou_threshold",
    )
    assert collect_sorted_tuples(warehouse.run_metrics.read(), *columns) == [
        ("batch_0", 1, 0, None, None, 0.45)
    ]


def test_backlog_drains_in_bounded_batches(spark, consumer, warehouse, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topics", max_bytes_per_batch=1)
    for offset in range(2):
        topic.messages.append(
            make_topic_df(spark, [make_payload()], offset).coalesce(1)
        )
    drain_topic(consumer, topic)
    assert collect_sorted_tuples(
        warehouse.run_metrics.read(), "batch_id", "n_messages"
    ) == [(0, 1), (1, 1)]
    assert collect_sorted_tuples(
        warehouse.facts.read(), "detection_id", "msg_offset"
    ) == [(1, 0), (2, 1)]


def test_calls_with_low_confidence_or_no_candidates_are_recorded(
    consumer, topic, warehouse
):
    sparse_image = encode_png(
        draw_rectangles((0, 0, 2, 2, 1), (20, 20, 22, 22, 1), (4, 6, 14, 16, 0))
    )
    send_messages(
        topic,
        0,
        make_payload(sparse_image, frame_id="two"),
        make_payload(encode_png(draw_rectangles()), frame_id="none"),
        b"junk",
    )
    drain_topic(consumer, topic)
    stats_df = frame_stats(warehouse.calls.read())
    assert collect_sorted_tuples(
        stats_df, "frame_id", "n_candidates", "n_detections"
    ) == [("none", 0, 0), ("two", 2, 1)]


def test_interrupted_retry_causes_no_data_loss_or_duplicates(
    spark, consumer, topic, warehouse, monkeypatch
):
    warehouse.dim_source.append(dim_source(spark))
    send_messages(
        topic,
        0,
        make_payload(),
        make_payload(stream="twice"),
        make_payload(encode_png(draw_rectangles()), stream="twice"),
        b"junk",
    )
    drain_topic(consumer, topic)
    maintenance.deduplicate_sources(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.rejected_frames, "_write", lambda *_: 1 / 0)
        consumer.retry_rejected()
    consumer.retry_rejected()
    assert collect_sorted_tuples(
        warehouse.facts.read(), "detection_id", "msg_offset", "source_id"
    ) == [(1, 0, 1), (2, 1, 2)]
    assert collect_sorted_tuples(warehouse.calls.read(), "msg_offset") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_frames.read(), "reason", "payload"
    ) == [("bad_json", b"junk")]


def test_recorded_calls_and_retry_account_for_all_sample_messages(spark, data_dir):
    messages = collect_dicts(replays.retry_rejected_frames(spark, data_dir))
    columns = ("msg_partition", "msg_offset", "n_detections")
    accepted_rows = [
        tuple(message[name] for name in columns)
        for message in messages
        if not message["first_reason"]
    ]
    calls_df = replays.stream_frame_stats(spark, data_dir)
    assert collect_sorted_tuples(calls_df, *columns) == sorted(accepted_rows)
    assert set(collect_sorted_tuples(calls_df, "experiment_name")) == {
        ("frame-detection",)
    }
    assert all(
        message["final_reason"] in (None, message["first_reason"])
        for message in messages
    )
    assert {
        message["first_reason"] for message in messages if not message["final_reason"]
    } == {None, "ambiguous_source"}


def test_known_class_ranges_handles_large_vocabulary_with_gaps(spark):
    indexes_df = spark.range(200_000).filter("id != 7").toDF("cls")
    assert known_class_ranges(indexes_df.union(indexes_df.limit(3))) == [
        range(7),
        range(8, 200_000),
    ]
