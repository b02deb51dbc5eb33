"""Bounding-box geometry. A frame's boxes are stored in one array, so filtering them needs no shuffle.

The array functions take and return Spark SQL strings for ``F.expr``. Nested lambdas are more readable
in SQL, and a string needs one Py4J call, whereas the Column API makes several per operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from framelytics.functions import Sql
from framelytics.functions.numbers import (
    CONFIDENCE_PLACES,
    COORDINATE_PLACES,
    UNITS_PER_PIXEL,
    clamp,
    integer_divide,
)
from framelytics.schemas import FRAME_SIZE, FINAL_BOXES_SCHEMA

CORNERS = ("x1", "y1", "x2", "y2")

# Fact table box format: top-left corner and size. Sizes are computed before half-even rounding.
FACT_MEASURES = (
    f"bround(conf, {CONFIDENCE_PLACES}) AS confidence",
    f"bround(x1, {COORDINATE_PLACES}) AS bbox_x",
    f"bround(y1, {COORDINATE_PLACES}) AS bbox_y",
    f"bround(x2 - x1, {COORDINATE_PLACES}) AS bbox_w",
    f"bround(y2 - y1, {COORDINATE_PLACES}) AS bbox_h",
)


@dataclass(frozen=True)
class Thresholds:
    """The minimum confidence for a box, and its maximum IoU with a higher-ranked box."""

    confidence: float = 0.4
    iou: float = 0.45


DEFAULT_THRESHOLDS = Thresholds()


def area(box: Sql) -> Sql:
    return f"(({box}.x2 - {box}.x1) * ({box}.y2 - {box}.y1))"


def intersects(a: Sql, b: Sql) -> Sql:
    return (
        f"({a}.x1 < {b}.x2 AND {b}.x1 < {a}.x2 AND {a}.y1 < {b}.y2 AND {b}.y1 < {a}.y2)"
    )


def intersection_area(a: Sql, b: Sql) -> Sql:
    """Return the intersection area of two boxes, assuming they intersect."""
    return f"((least({a}.x2, {b}.x2) - greatest({a}.x1, {b}.x1)) * (least({a}.y2, {b}.y2) - greatest({a}.y1, {b}.y1)))"


def iou(a: Sql, b: Sql) -> Sql:
    """Return the intersection over union, or 0 if the union is empty."""
    overlap = intersection_area(a, b)
    return f"if({intersects(a, b)}, coalesce(try_divide({overlap}, {area(a)} + {area(b)} - {overlap}), 0D), 0D)"


def filter_by_confidence(candidates: Sql, min_confidence: float) -> Sql:
    """Return the candidates at or above the threshold, sorted by descending confidence and then by index.

    Each box's index in the original array is added as ``box_index``.
    """
    fields = ", ".join(f"it.{name} AS {name}" for name in ("cls", "conf", *CORNERS))
    indexed_boxes = (
        f"transform({candidates}, (it, i) -> struct(i AS box_index, {fields}))"
    )
    return f"""array_sort(
        filter({indexed_boxes}, it -> it.conf >= {min_confidence}D),
        (a, b) -> CASE WHEN a.conf > b.conf THEN -1 WHEN a.conf < b.conf THEN 1 ELSE a.box_index - b.box_index END)"""


def non_max_suppression(sorted_boxes: Sql, max_iou: float) -> Sql:
    """Apply greedy NMS: in order, drop each box whose IoU with a *kept* box of its class exceeds ``max_iou``."""
    is_suppressed = f"exists(so_far, better -> better.cls = it.cls AND {iou('better', 'it')} > {max_iou}D)"
    return f"""aggregate(
        {sorted_boxes}, CAST(array() AS {FINAL_BOXES_SCHEMA}), (so_far, it) -> if({is_suppressed}, so_far, array_append(so_far, it)))"""


def postprocess_boxes(
    candidates: Sql = "boxes", thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Sql:
    """Apply the confidence threshold and NMS, returning boxes by descending confidence. A null array yields null."""
    return non_max_suppression(
        filter_by_confidence(candidates, thresholds.confidence), thresholds.iou
    )


def grid_cell(low: Column, high: Column, cell_pixels: int) -> Column:
    """Return the grid column or row containing the midpoint of two coordinates given in hundredths of a pixel.

    A midpoint on a boundary falls in the higher cell, and one outside the frame is clamped to the nearest cell.
    """
    cell = integer_divide(low + high, 2 * cell_pixels * UNITS_PER_PIXEL)
    return clamp(cell, 0, (FRAME_SIZE - 1) // cell_pixels).cast("int")
