"""Tests for box thresholds, non-maximum suppression (NMS) and box formatting."""

from hypothesis import given, settings
from hypothesis import strategies as st

from framelytics.functions.boxes import DEFAULT_THRESHOLDS, Thresholds
from framelytics.operators import detections
from framelytics.operators.dimensions import lookup_source_id
from tests.building import (
    make_box,
    make_model_call,
    calls,
    dim_class,
    dim_source,
    vocabulary,
)
from tests.comparing import collect_sorted_tuples

SIDES = st.integers(0, 6).map(lambda step: step * 20.0)
CANDIDATE_BOXES = st.builds(
    lambda x, y, width, height, conf, cls: make_box(
        x, y, x + width, y + height, conf, cls
    ),
    *[SIDES] * 4,
    st.sampled_from([0.3, 0.4, 0.6, 0.9]),
    st.integers(0, 1),
)


def get_nms_indexes(spark, boxes, thresholds=DEFAULT_THRESHOLDS):
    nms_df = detections.suppress_overlaps(
        calls(spark, [make_model_call(1, boxes)]), thresholds
    )
    return [index for (index,) in collect_sorted_tuples(nms_df, "box_index")]


def compute_iou(a, b):
    width = min(a["x2"], b["x2"]) - max(a["x1"], b["x1"])
    height = min(a["y2"], b["y2"]) - max(a["y1"], b["y1"])
    intersection = max(width, 0) * max(height, 0)
    union = (
        sum((box["x2"] - box["x1"]) * (box["y2"] - box["y1"]) for box in (a, b))
        - intersection
    )
    return intersection / union if union else 0


def reference_nms(boxes):
    selected_indexes = []
    for index, box in sorted(enumerate(boxes), key=lambda pair: -pair[1]["conf"]):
        if box["conf"] >= 0.4 and all(
            boxes[k]["cls"] != box["cls"] or compute_iou(boxes[k], box) <= 0.45
            for k in selected_indexes
        ):
            selected_indexes.append(index)
    return selected_indexes


def test_only_retained_boxes_of_same_class_suppress_overlaps(spark):
    boxes = [
        make_box(0, 0, 100, 100, 0.9),
        make_box(30, 0, 130, 100, 0.8),
        make_box(60, 0, 160, 100, 0.7),
        make_box(0, 0, 100, 100, 0.6, cls=1),
        make_box(200, 0, 300, 100, 0.5),
        make_box(200, 0, 245, 100, 0.4),
        make_box(400, 0, 500, 100, 0.39),
    ]
    assert get_nms_indexes(spark, boxes) == [0, 2, 3, 4, 5]
    assert get_nms_indexes(spark, boxes, Thresholds(confidence=1e-05, iou=0.2)) == [
        0,
        3,
        4,
        6,
    ]


def test_nms_does_not_truncate_long_box_list(spark):
    assert get_nms_indexes(
        spark, [make_box(n, 0, n + 1, 1) for n in range(1_500)]
    ) == list(range(1_500))


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(CANDIDATE_BOXES, max_size=12), min_size=10, max_size=25))
def test_nms_matches_reference_implementation(spark, frames):
    nms_df = detections.suppress_overlaps(
        calls(
            spark,
            [make_model_call(*indexed_frame) for indexed_frame in enumerate(frames)],
        )
    )
    expected = [
        (call_id, index)
        for call_id, boxes in enumerate(frames)
        for index in reference_nms(boxes)
    ]
    assert collect_sorted_tuples(nms_df, "call_id", "box_index") == sorted(expected)


def test_box_sizes_are_computed_before_half_even_rounding(spark):
    nms_df = detections.suppress_overlaps(
        calls(
            spark,
            [make_model_call(1, [make_box(0.125, 0.375, 10.375, 2, 0.40625, cls=2)])],
        )
    )
    facts_df = detections.to_facts(
        lookup_source_id(nms_df, dim_source(spark)), vocabulary(spark), dim_class(spark)
    )
    columns = (
        "confidence",
        "bbox_x",
        "bbox_y",
        "bbox_w",
        "bbox_h",
        "class_name",
        "class_id",
    )
    assert collect_sorted_tuples(facts_df, *columns) == [
        (0.4062, 0.12, 0.38, 10.25, 1.62, "trolley", None)
    ]


def test_latency_is_reported_only_for_batches_that_stored_facts(spark):
    two_boxes = [make_box(0, 0, 9, 9), make_box(20, 20, 29, 29)]
    one_box = [make_box(0, 0, 9, 9)]
    model_calls = [
        make_model_call(1, two_boxes, batch_id=4, latency_ms=30.0),
        make_model_call(2, [], batch_id=4, latency_ms=50.0),
        make_model_call(3, one_box, batch_id=4, latency_ms=40.0),
        make_model_call(4, [], batch_id=5),
    ]
    metrics_df = detections.batch_metrics(
        calls(spark, model_calls), vocabulary(spark), dim_source(spark)
    )
    assert collect_sorted_tuples(metrics_df) == [
        (4, "batch_4", 3, 3, 3, 40.0, 24.0),
        (5, "batch_5", 1, 1, 0, None, None),
    ]
