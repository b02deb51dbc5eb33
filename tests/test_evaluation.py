"""Tests for annotation parsing, matching and average precision against hand-computed results."""

import pytest

from framelytics.functions.boxes import Thresholds
from framelytics.operators import evaluation
from framelytics.operators.annotations import parse_annotation_lines
from framelytics.schemas import LABEL_FILES
from tests.building import make_box, make_model_call, calls, make_df
from tests.comparing import collect_sorted_tuples

# Two objects of class 0: one at (0, 0, 160, 160) and one at (320, 0, 480, 160).
TWO_OBJECT_LABELS = "0 .125 .125 .25 .25\n0 .625 .125 .25 .25\n"


def make_labels_df(spark, content):
    return make_df(spark, LABEL_FILES, [{"file_path": "a.txt", "content": content}])


def test_invalid_lines_report_line_number_and_reason(spark):
    # Synthetic annotation lines that are deliberately invalid.
    content = "# note\r\n \t\n\t007  5e-1 .5 1 0.25 \r\n0 .5 .5 0 1\n0 .5 .5 nan 1\n1234567890 .5 .5 1 1"
    lines_df = parse_annotation_lines(make_labels_df(spark, content))
    assert dict(collect_sorted_tuples(lines_df, "line_no", "reason")) == {
        1: "malformed",
        3: None,
        4: "out_of_range",
        5: "malformed",
        6: "malformed",
    }
    valid_df = lines_df.filter("reason IS NULL")
    assert collect_sorted_tuples(
        valid_df, "filename", "cls", "bbox_x", "bbox_y", "bbox_w", "bbox_h"
    ) == [("a.jpg", 7, 0, 240, 640, 160)]


def test_higher_confidence_box_is_matched_first(spark):
    half_overlap_box = make_box(0, 0, 80, 160, 0.9)
    exact_but_wrong_class = make_box(0, 0, 160, 160, 0.5, cls=1)
    calls_df = calls(
        spark,
        [
            make_model_call(1, [exact_but_wrong_class, half_overlap_box]),
            make_model_call(2, None),
            make_model_call(3, [half_overlap_box], filename="b.jpg"),
        ],
    )
    outcomes_df = evaluation.match_annotations(
        calls_df, make_labels_df(spark, TWO_OBJECT_LABELS), same_class=False
    )
    assert collect_sorted_tuples(
        outcomes_df, "call_id", "box_index", "line_no", "outcome", "iou"
    ) == [
        (1, None, 2, "miss", None),
        (1, 0, None, "false_alarm", None),
        (1, 1, 1, "hit", 0.5),
    ]


def test_empty_annotation_file_makes_all_boxes_false_positives(spark):
    outcomes_df = evaluation.match_annotations(
        calls(spark, [make_model_call(1, [make_box(0, 0, 9, 9)])]),
        make_labels_df(spark, ""),
    )
    assert collect_sorted_tuples(
        evaluation.precision_recall(outcomes_df, [90, 95])
    ) == [
        ("main", 0, 90, 0, 1, 0, 0.0, None),
        ("main", 0, 95, 0, 0, 0, None, None),
    ]


def test_average_precision_uses_interpolated_precision(spark):
    boxes = [
        make_box(0, 300, 9, 309, 0.9),
        make_box(0, 0, 160, 160, 0.8),
        make_box(320, 0, 480, 160, 0.1),
        make_box(9, 400, 99, 500, 0.05),
    ]
    calls_df = calls(spark, [make_model_call(1, boxes)])
    outcomes_df = evaluation.match_annotations(
        calls_df,
        make_labels_df(spark, TWO_OBJECT_LABELS + "5 .5 .5 1 1"),
        Thresholds(0.0),
    )
    assert collect_sorted_tuples(evaluation.average_precision(outcomes_df)) == [
        ("main", 0, 2, 4, pytest.approx(2 / 3), pytest.approx(1 / 3)),
        ("main", 5, 1, 0, 0.0, pytest.approx(1 / 3)),
    ]
