"""Tests for building, parsing and validating frame messages, and for topic I/O."""

import base64
import json
from datetime import UTC, datetime

from framelytics import schemas
from framelytics.jobs.frames import publish_frames, quarantine_frames
from framelytics.operators.messages import (
    MESSAGE_KEYS,
    build_frame_messages,
    parse_frame_messages,
)
from framelytics.runtime import run_concurrently
from framelytics.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.building import (
    ABSENT,
    NOW,
    RED_SQUARE,
    make_timestamp,
    dim_source,
    make_df,
    make_payload,
    make_topic_df,
)
from tests.comparing import collect_dicts, collect_sorted_tuples


def parse_payload_column(spark, column, *payloads):
    parsed_df = parse_frame_messages(
        make_topic_df(spark, payloads), make_timestamp("09:00")
    )
    return [
        value for _, value in collect_sorted_tuples(parsed_df, "msg_offset", column)
    ]


def test_defaults_apply_only_to_missing_keys(spark):
    missing_keys = b"{}"
    null_values = json.dumps(dict.fromkeys(MESSAGE_KEYS)).encode()
    assert parse_payload_column(spark, "stream_name", missing_keys, null_values) == [
        "unknown",
        None,
    ]
    assert parse_payload_column(spark, "detected_at", missing_keys, null_values) == [
        make_timestamp("09:00"),
        None,
    ]
    assert parse_payload_column(spark, "image_b64", missing_keys, null_values) == [
        "",
        None,
    ]


def test_generated_frame_ids_are_unique_and_deterministic(spark):
    first_id, second_id, null_id = frame_ids = parse_payload_column(
        spark, "frame_id", b"{}", b"{}", b'{"frame_id": null}'
    )
    assert first_id != second_id and null_id is None
    assert frame_ids == parse_payload_column(
        spark, "frame_id", b"{}", b"{}", b'{"frame_id": null}'
    )


def test_parses_only_top_level_keys_case_sensitively(spark):
    payloads = [
        b'{"Stream": "a", "relay": {"stream": "b"}}',
        b'\n{"stream":\n" c ", "stream": " d "} ',
    ]
    assert parse_payload_column(spark, "stream_name", *payloads, b'{"stream": 7}') == [
        "unknown",
        " d ",
        "7",
    ]


def test_timestamp_must_be_epoch_seconds_within_years_1_to_9999(spark):
    valid = [1741879748.8277939, -0.0000004, 0, 1.7e9, -62135596800, 253402300799.5]
    invalid = [-62135596801, 253402300800, 1e300, "1741879748", True, [1], "soon"]
    timestamps = parse_payload_column(
        spark,
        "detected_at",
        *(make_payload(timestamp=value) for value in (*valid, *invalid)),
    )
    assert timestamps == [
        *(datetime.fromtimestamp(value, UTC) for value in valid),
        *[None] * len(invalid),
    ]


def test_parsing_preserves_numeric_precision(spark):
    numbers = ["1.50", "1e3", "1234567890" * 4, "9" * 1100]
    assert (
        parse_payload_column(
            spark,
            "frame_id",
            *(f'{{"frame_id": {number}}}'.encode() for number in numbers),
        )
        == numbers
    )
    seconds = [
        "253402300799.999999",
        "1742230000.12345651",
        "1e-999999999999",
        "1e999999999999",
    ]
    timestamps = parse_payload_column(
        spark,
        "detected_at",
        *(f'{{"timestamp": {number}}}'.encode() for number in seconds),
    )
    assert [ts and (ts.year, ts.microsecond) for ts in timestamps] == [
        (9999, 999999),
        (2025, 123457),
        (1970, 0),
        None,
    ]


def test_is_object_depends_only_on_json_syntax(spark):
    # Synthetic payloads: an object with trailing garbage, followed by valid edge cases.
    trailing_garbage = b'{"frame_id":"a"},{"payload_ends_here":1}]} junk'
    duplicate_nested_key = b'{"frame_id":"a","filename":{"k":1,"k":2}}'
    deeply_nested = b'{"stream":' + b"[" * 5000 + b"]" * 5000 + b"}"
    large_payload = make_payload(image_b64="A" * 21_000_000)
    assert parse_payload_column(
        spark,
        "is_object",
        trailing_garbage,
        duplicate_nested_key,
        deeply_nested,
        large_payload,
    ) == [False, True, True, True]


def test_timestamp_is_generated_per_message(spark):
    images_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS filename", "binary(space(9999)) AS content"
    )
    timestamps = [
        json.loads(payload)["timestamp"]
        for (payload,) in collect_sorted_tuples(
            build_frame_messages(images_df), "payload"
        )
    ]
    assert len(set(timestamps)) > 100


def test_is_object_matches_json_loads_on_corrupted_payloads(spark):
    # Every variant of a synthetic message with up to two bytes deleted, plus a few that close prematurely.
    original = b'{"x": [1, {"a": -0.5e3}], "stream": "\\u00e9"}'
    corrupted = {
        original[:i] + original[i + 1 : j] + original[j + 1 :]
        for j in range(len(original))
        for i in range(j + 1)
    }
    payloads = [
        *sorted(corrupted),
        b"{}]}",
        b'{}],"x":[1',
        b"{},{}]}",
        b"\xef\xbb\xbf{}",
    ]

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            return False

    assert parse_payload_column(spark, "is_object", *payloads) == [
        is_json_object(payload) for payload in payloads
    ]


def test_messages_are_accepted_or_quarantined_with_first_failure_reason(
    spark, warehouse
):
    # Synthetic payloads, most deliberately invalid, paired with their expected rejection reason.
    cases = [
        *(
            (payload, "bad_json")
            for payload in (
                None,
                b"",
                b"[{}]",
                b"{} {}",
                b"{},{}",
                b"{'a': 1}",
                b'{"a": "\xff"}',
            )
        ),
        (make_payload(b"junk", timestamp=None, frame_id=None), "bad_timestamp"),
        (make_payload(RED_SQUARE[:-1], frame_id=None), "bad_image"),
        (make_payload(image_b64=ABSENT), "bad_image"),
        (make_payload(frame_id="é" * 101, stream="twice"), "bad_frame_id"),
        (make_payload(stream="twice"), "ambiguous_source"),
        (
            make_payload(
                frame_id="é" * 100,
                stream=None,
                timestamp=NOW.timestamp() + 1e6,
                extra=[1],
            ),
            None,
        ),
        (make_payload(frame_id=ABSENT, timestamp=ABSENT, stream="unregistered"), None),
    ]
    messages_df = make_topic_df(spark, [payload for payload, _ in cases])
    accepted_df = quarantine_frames(
        messages_df, dim_source(spark), warehouse.rejected_frames
    )
    rejected_rows = collect_sorted_tuples(
        warehouse.rejected_frames.read(), "msg_offset", "payload", "reason"
    )
    accepted_rows = [
        (*row, None)
        for row in collect_sorted_tuples(accepted_df, "msg_offset", "payload")
    ]
    assert rejected_rows + accepted_rows == [
        (offset, *case) for offset, case in enumerate(cases)
    ]


def test_producer_publishes_unkeyed_messages_and_quarantines_invalid_files(
    spark, warehouse, tmp_path
):
    contents = {
        "a.jpg": RED_SQUARE,
        "copy.jpg": RED_SQUARE,
        "empty.jpg": b"",
        "notes.txt": b"x",
    }
    files_df = make_df(
        spark,
        schemas.IMAGE_FILES,
        ({"file_path": path, "content": content} for path, content in contents.items()),
    )
    topic = FolderTopic(spark, tmp_path)
    rejected_table = warehouse.table(schemas.REJECTED_FILES)
    publish_frames(files_df, topic, rejected_table, "yard")
    publish_frames(files_df, topic, rejected_table, "yard")
    publish_frames(
        files_df.filter("file_path = 'a.jpg'"),
        topic,
        rejected_table,
        max_message_bytes=1_000,
    )

    published = collect_dicts(topic.messages.read())
    assert (
        len({(row["msg_partition"], row["msg_offset"]) for row in published})
        == len(published)
        == 4
    )
    assert {(row["topic"], row["msg_key"]) for row in published} == {
        ("raw-frames", None)
    }
    message = json.loads(published[0]["payload"])
    assert (
        tuple(message) == MESSAGE_KEYS
        and message["stream"] == "yard"
        and isinstance(message["timestamp"], float)
    )
    assert base64.b64decode(message["image_b64"], validate=True).startswith(b"\xff\xd8")
    assert set(collect_sorted_tuples(rejected_table.read(), "filename", "reason")) == {
        ("empty.jpg", "bad_image"),
        ("a.jpg", "too_large"),
    }


def test_concurrent_producers_get_unique_offsets(spark, tmp_path):
    message_df = make_topic_df(spark, [make_payload()]).coalesce(1)
    run_concurrently(
        spark, *[lambda: FolderTopic(spark, tmp_path).publish(message_df)] * 3
    )
    assert collect_sorted_tuples(
        FolderTopic(spark, tmp_path).messages.read(), "msg_offset"
    ) == [(1,), (2,), (3,)]


def test_kafka_options_and_columns(spark):
    topic = KafkaTopic(
        spark, "broker:9092", options={"minPartitions": "3"}, max_messages_per_batch=50
    )
    common_options = {"kafka.bootstrap.servers": "broker:9092", "minPartitions": "3"}
    read_options = {
        "subscribe": "raw-frames",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }
    assert topic.read_options("latest") == common_options | read_options
    assert "maxOffsetsPerTrigger" in KafkaTopic(spark, "broker:9092").read_options(
        "latest"
    )
    assert topic.write_options() == {
        **common_options,
        "topic": "raw-frames",
        "kafka.max.request.size": "10485760",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, kind int"
    renamed_df = from_kafka_records(
        spark.createDataFrame([(None, b"{}", "raw-frames", 2, 9, NOW, 0)], kafka_schema)
    )
    assert renamed_df.dtypes == list(schemas.RAW_FRAMES.columns.items())
    assert collect_sorted_tuples(renamed_df) == [(9, 2, "raw-frames", NOW, None, b"{}")]
