"""Test the predefined image queries against a row-by-row reference implementation."""

import base64
import json
from collections import Counter, defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from uuid import UUID

import numpy as np
import pyarrow.parquet as pq
import pytest

from framelytics.functions.pictures import decode_picture
from framelytics.plans import frames, replays
from framelytics.plans.snapshot import AS_OF, LAST_DAY
from tests.comparing import assert_rows_equal, collect_dicts, collect_sorted_tuples


def read_snapshot_rows(snapshot, table_name):
    return pq.read_table(f"{snapshot}/{table_name}.parquet").to_pylist()


def is_complete_image(content):
    is_complete_jpeg = content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9")
    return is_complete_jpeg or (
        content.startswith(b"\x89PNG") and content[-8:-4] == b"IEND"
    )


def decode_images(spark, contents):
    """Return the RGB planes of each complete image, keyed by its encoded bytes."""
    images_df = spark.createDataFrame(
        [(content,) for content in set(contents) if is_complete_image(content)],
        "content binary",
    )
    decoded = collect_dicts(
        images_df.select("content", decode_picture("content").alias("it")).select(
            "content", "it.*"
        )
    )
    return {
        row["content"]: np.frombuffer(row["planes"], np.uint8).reshape(
            3, row["height"], -1
        )
        for row in decoded
    }


def detect_bright_boxes(planes):
    """Yield (cls, x1, y1, x2, y2, fill_ratio) per channel if bright pixels fill at least 40% of their bounding box."""
    for cls, plane in enumerate(planes):
        ys, xs = (indices.tolist() for indices in np.nonzero(plane >= 128))
        if xs:
            x1 = min(xs)
            y1 = min(ys)
            x2 = max(xs) + 1
            y2 = max(ys) + 1
            if (fill_ratio := Fraction(len(xs), (x2 - x1) * (y2 - y1))) >= Fraction(
                2, 5
            ):
                yield cls, x1, y1, x2, y2, fill_ratio


def try_parse(parse_fn):
    try:
        return parse_fn()
    except (ValueError, TypeError, AttributeError, KeyError):
        return None


@pytest.fixture(scope="module")
def pictures(spark, snapshot):
    """Map each non-empty, top-level .jpg file to its RGB planes, or None if the image is incomplete."""
    files = {
        row["file_path"]: row["content"]
        for row in read_snapshot_rows(snapshot, "image_files")
        if row["content"]
    }
    planes = decode_images(spark, files.values())
    return {
        path: planes.get(content)
        for path, content in files.items()
        if path.endswith(".jpg") and "/" not in path
    }


@pytest.fixture(scope="module")
def messages(spark, snapshot):
    """Return the topic records with their expected ``fields``, ``planes``, ``time``, ``reason`` and ``boxes``."""
    rows = read_snapshot_rows(snapshot, "raw_frames")
    source_counts = Counter(
        row["stream_name"] for row in read_snapshot_rows(snapshot, "dim_source")
    )
    for row in rows:
        row["fields"] = try_parse(
            lambda row=row: {**json.loads(row["payload"].decode())}
        )
        row["content"] = (
            try_parse(
                lambda row=row: base64.b64decode(
                    row["fields"]["image_b64"], validate=True
                )
            )
            or b""
        )
    planes = decode_images(spark, (row["content"] for row in rows))
    for row in rows:
        fields = {
            "frame_id": "",
            "stream": "unknown",
            "timestamp": AS_OF.timestamp(),
            **(row["fields"] or {}),
        }
        row["key"] = row["msg_partition"], row["msg_offset"]
        row["planes"], row["stream"] = planes.get(row["content"]), fields["stream"]
        row["time"] = try_parse(
            lambda fields=fields: datetime.fromtimestamp(fields["timestamp"], UTC)
        )
        rejection_checks = {
            "bad_json": row["fields"] is None,
            "bad_timestamp": row["time"] is None,
            "bad_image": row["planes"] is None,
            "bad_frame_id": fields["frame_id"] is None
            or len(str(fields["frame_id"])) > 100,
            "ambiguous_source": source_counts[fields["stream"]] > 1,
        }
        row["reason"] = next(
            (reason for reason, failed in rejection_checks.items() if failed), None
        )
        row["boxes"] = [] if row["reason"] else list(detect_bright_boxes(row["planes"]))
    return rows


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def test_quarantine_frames(spark, snapshot, messages):
    expected = [
        (
            *msg["key"],
            msg["reason"],
            None if msg["payload"] is None else len(msg["payload"]),
        )
        for msg in messages
        if msg["reason"]
    ]
    assert_rows_equal(
        collect_sorted_tuples(frames.quarantine_frames(spark, snapshot)), expected
    )


def test_decode_frames(spark, snapshot, messages):
    expected = [
        (
            *msg["key"],
            *msg["planes"].shape[:0:-1],
            *msg["planes"].mean(axis=(1, 2)).tolist(),
        )
        for msg in messages
        if msg["planes"] is not None
    ]
    assert_rows_equal(
        collect_sorted_tuples(frames.decode_frames(spark, snapshot)), expected
    )


def test_stream_detections(spark, snapshot, messages):
    class_names = {
        row["cls"]: row["class_name"]
        for row in read_snapshot_rows(snapshot, "model_classes")
    }
    class_ids = {
        row["class_name"]: row["class_id"]
        for row in read_snapshot_rows(snapshot, "dim_class")
    }
    source_ids = {
        row["stream_name"]: row["source_id"]
        for row in read_snapshot_rows(snapshot, "dim_source")
    }
    expected = [
        (
            *msg["key"],
            cls,
            msg["time"],
            class_ids.get(class_names[cls]),
            source_ids.get(msg["stream"]),
        )
        + (float(round(confidence, 4)), x1, y1, x2 - x1, y2 - y1)
        for msg in messages
        for cls, x1, y1, x2, y2, confidence in msg["boxes"]
    ]
    facts_df = replays.stream_detections(spark, snapshot)
    assert_rows_equal(
        collect_sorted_tuples(facts_df.drop("detection_id", "frame_id")), expected
    )
    assert len(set(collect_sorted_tuples(facts_df, "detection_id"))) == len(expected)
    input_frame_ids = {
        msg["key"]: msg["fields"].get("frame_id") for msg in messages if msg["boxes"]
    }
    for partition, offset, frame_id in collect_sorted_tuples(
        facts_df, "msg_partition", "msg_offset", "frame_id"
    ):
        input_frame_id = input_frame_ids[partition, offset]
        assert frame_id == str(
            UUID(frame_id) if input_frame_id is None else input_frame_id
        )


def test_stream_detections_restart(spark, snapshot, messages):
    expected = [
        (
            *msg["key"],
            len(msg["boxes"]),
            float(sum(round(box[-1], 4) for box in msg["boxes"])),
        )
        for msg in messages
        if msg["boxes"]
    ]
    assert_rows_equal(
        collect_sorted_tuples(replays.stream_detections_restart(spark, snapshot)),
        expected,
    )


def test_stream_detections_from_latest(spark, snapshot, messages):
    partitions = group_rows(
        (msg for msg in messages if msg["appended_at"] >= LAST_DAY),
        lambda msg: msg["msg_partition"],
    )
    expected = [
        (
            partition,
            min(msg["msg_offset"] for msg in group),
            max(msg["msg_offset"] for msg in group),
            len(group),
        )
        + (
            sum(bool(msg["reason"]) for msg in group),
            sum(len(msg["boxes"]) for msg in group),
        )
        for partition, group in partitions.items()
    ]
    assert_rows_equal(
        collect_sorted_tuples(replays.stream_detections_from_latest(spark, snapshot)),
        expected,
    )


def test_stream_run_metrics(spark, snapshot, messages):
    daily_batches = sorted(
        group_rows(messages, lambda msg: msg["appended_at"].date()).items()
    )
    expected = [
        (
            date,
            batch_id,
            f"batch_{batch_id}",
            len(group),
            sum(not msg["reason"] for msg in group),
        )
        + (sum(len(msg["boxes"]) for msg in group), "bright-channel", 0.4)
        for batch_id, (date, group) in enumerate(daily_batches)
    ]
    metrics_df = replays.stream_run_metrics(spark, snapshot)
    assert_rows_equal(
        collect_sorted_tuples(metrics_df.drop("avg_latency_ms")), expected
    )
    for rows_written, latency in collect_sorted_tuples(
        metrics_df, "rows_written", "avg_latency_ms"
    ):
        assert latency > 0 if rows_written else latency is None


def test_detect_objects(spark, snapshot, pictures):
    class_names = {
        row["cls"]: row["class_name"]
        for row in read_snapshot_rows(snapshot, "model_classes")
    }
    expected = [
        (path, cls, class_names[cls], *corners, float(confidence))
        for path, planes in pictures.items()
        if planes is not None
        for cls, *corners, confidence in detect_bright_boxes(planes)
    ]
    detections_df = frames.detect_objects(spark, snapshot)
    assert_rows_equal(collect_sorted_tuples(detections_df.drop("latency_ms")), expected)
    assert min(collect_sorted_tuples(detections_df, "latency_ms")) > (0,)


def test_stream_image_folder(spark, snapshot, pictures):
    def summarize_image(planes):
        confidences = [float(box[-1]) for box in detect_bright_boxes(planes)]
        return (
            "ok",
            *planes.shape[:0:-1],
            len(confidences),
            max(confidences, default=None),
        )

    bad_image_summary = ("bad_image", None, None, None, None)
    expected = [
        (path, *(bad_image_summary if planes is None else summarize_image(planes)))
        for path, planes in pictures.items()
    ]
    assert_rows_equal(
        collect_sorted_tuples(replays.stream_image_folder(spark, snapshot)), expected
    )


def test_publish_frames(spark, snapshot, pictures):
    started_at = datetime.now(UTC)
    published = collect_dicts(frames.publish_frames(spark, snapshot))
    assert sorted(row["filename"] for row in published) == sorted(
        path for path, planes in pictures.items() if planes is not None
    )
    assert len({UUID(row["frame_id"]) for row in published}) == len(published)
    for row in published:
        assert (row["stream_name"], row["width"], row["height"]) == (
            "coco128-stream",
            640,
            640,
        )
        assert started_at <= row["sent_at"] <= datetime.now(UTC)
        means = [row["mean_red"], row["mean_green"], row["mean_blue"]]
        assert means == pytest.approx(
            pictures[row["filename"]].mean(axis=(1, 2)).tolist(), abs=3
        )


def test_images_to_report(spark, snapshot, pictures):
    expected_boxes = [
        box
        for planes in pictures.values()
        if planes is not None
        for box in detect_bright_boxes(planes)
    ]
    report = {
        row["class_name"]: row
        for row in collect_dicts(frames.images_to_report(spark, snapshot))
    }
    assert set(report) == {"person", "car"}
    for cls, name in enumerate(["person", "car"]):
        confidences = [float(box[-1]) for box in expected_boxes if box[0] == cls]
        assert (
            report[name]["total"]
            == report[name]["summary_total"]
            == pytest.approx(len(confidences), rel=0.15, abs=3)
        )
        assert report[name]["avg_conf"] == pytest.approx(np.mean(confidences), abs=0.05)
