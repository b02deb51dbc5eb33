"""Object tracking: link detections of the same object across frames.

Two facts are linked if they have the same camera and class, occur within a short time gap and exceed
an IoU threshold. A track is a connected component of these links, and can last for days. The algorithm
runs in three steps so that no camera or track has to fit into a single task:

1. Deduplicate identical boxes and partition the result into short, overlapping time slices. Slices
   that are still skewed are split into salt buckets.
2. Sweep each task's slices in time order, one batch at a time, and label tracklets (partial tracks).
   Only boxes that share a grid cell are compared.
3. Merge tracklets into tracks using the boxes replicated across slice or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nullif,
    struct,
    timestamp_micros,
    when,
)

from framelytics.functions.boxes import CORNERS
from framelytics.functions.numbers import UNITS_PER_PIXEL
from framelytics.functions.times import (
    hour_start,
    to_micros,
    micros_between,
    micros_into_bucket,
    time_bucket,
)
from framelytics.operators.components import connected_components, merge_labels
from framelytics.operators.skew import hot_keys
from framelytics.operators.spatial import with_exact_corners
from framelytics.runtime import materialize, ship_library
from framelytics.schemas import FRAME_SIZE

_BOX_KEY = ("source_id", "class_id", "detected_at", *CORNERS)
_SLICE_KEY = ("slice", "source_id", "class_id", "share")
_PAIRS_PER_CHUNK = 1 << 15
_CELLS_PER_BOX = 2


@dataclass(frozen=True)
class LinkRule:
    """Thresholds for linking two facts: a time difference in ``(0, max_gap]`` and IoU above ``min_iou``."""

    max_gap: timedelta = timedelta(seconds=2)
    min_iou: float = 0.45

    @property
    def slice_length(self) -> timedelta:
        return 100 * self.max_gap


DEFAULT_LINK_RULE = LinkRule()


def _build_sweep_timeline(
    times: np.ndarray, keys: list[np.ndarray], max_gap: int
) -> np.ndarray:
    """Build a monotonic timeline for boxes sorted by key and time, spacing different keys over ``max_gap`` apart."""
    deltas = np.diff(times, prepend=times[:1])
    for key in keys:
        deltas[np.diff(key, prepend=key[:1]) != 0] = max_gap + 1
    return np.cumsum(deltas)


def _assign_grid_cells(
    corners: list[np.ndarray], min_iou: Fraction
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return box indices and cell coordinates for every grid cell that a shrunken box touches, sorted by cell.

    Linked boxes overlap by more than ``min_iou / (1 + min_iou)`` of their summed widths, and likewise of
    their heights, so they still intersect after that fraction is trimmed from every side. Uses the finest
    grid that keeps replication low, and excludes zero-area boxes.
    """
    low, high = np.stack(corners[:2]), np.stack(corners[2:])
    valid_idx = np.flatnonzero((low < high).all(axis=0))
    low, high = (bound[:, valid_idx] - low.min() for bound in (low, high))
    margin = (
        (high - low) * min_iou.numerator // (min_iou.numerator + min_iou.denominator)
    )
    low, high = low + margin, high - margin
    while (high - low + 1.0).prod(axis=0).sum() > _CELLS_PER_BOX * valid_idx.size:
        low, high = low >> 1, high >> 1
    n_cols, n_rows = high - low + 1
    n_cells = n_cols * n_rows
    box_idx = np.repeat(np.arange(valid_idx.size), n_cells)
    cells = low[:, box_idx] + np.divmod(
        np.arange(box_idx.size) - (np.cumsum(n_cells) - n_cells)[box_idx],
        n_rows[box_idx],
    )
    order = np.lexsort(cells)
    return valid_idx[box_idx[order]], list(cells[:, order])


def _iter_index_pairs(
    start: np.ndarray, end: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` with ``start[i] <= j < end[i]``, in chunks of bounded size."""
    active_idx = np.flatnonzero(start < end)
    start = start[active_idx]
    while active_idx.size:
        counts = np.minimum(
            end[active_idx] - start, max(_PAIRS_PER_CHUNK // active_idx.size, 1)
        )
        offsets = np.cumsum(counts) - counts
        yield np.repeat(active_idx, counts), np.repeat(
            start - offsets, counts
        ) + np.arange(counts.sum())
        has_more = start + counts < end[active_idx]
        active_idx = active_idx[has_more]
        start = (start + counts)[has_more]


def _iter_candidate_pairs(
    timeline: np.ndarray, corners: list[np.ndarray], max_gap: int, min_iou: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of boxes that share a cell and follow each other within ``max_gap``. No link is missed."""
    box_idx, cells = _assign_grid_cells(corners, min_iou)
    timeline = _build_sweep_timeline(timeline[box_idx], cells, max_gap)
    start, end = (
        np.searchsorted(timeline, timeline + gap, "right") for gap in (0, max_gap)
    )
    return ((box_idx[a], box_idx[b]) for a, b in _iter_index_pairs(start, end))


def _find_connected_components(
    timeline: np.ndarray, corners: list[np.ndarray], rule: LinkRule
) -> np.ndarray:
    """Label each box with the lowest index in its connected component."""
    x1, y1, x2, y2 = corners
    area = (x2 - x1) * (y2 - y1)
    threshold = Fraction(str(rule.min_iou))
    labels = np.arange(timeline.size)
    for a, b in _iter_candidate_pairs(
        timeline, corners, to_micros(rule.max_gap), threshold
    ):
        labels_differ = labels[a] != labels[b]
        i, j = a[labels_differ], b[labels_differ]
        width = np.minimum(x2[i], x2[j]) - np.maximum(x1[i], x1[j])
        height = np.minimum(y2[i], y2[j]) - np.maximum(y1[i], y1[j])
        intersection = np.maximum(width, 0) * np.maximum(height, 0)
        is_linked = (intersection > 0) & (
            intersection * threshold.denominator
            > (area[i] + area[j] - intersection) * threshold.numerator
        )
        labels = merge_labels(labels, i[is_linked], j[is_linked])
    return labels


def _replace_columns(
    batch: pa.RecordBatch, **replacements: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [replacements.get(name, batch[name]) for name in batch.schema.names],
        batch.schema,
    )


def _label_batch(
    boxes: pa.RecordBatch, rule: LinkRule
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the boxes with ``piece`` set to their tracklet's lowest id, and replicas of the trailing boxes."""
    max_gap = to_micros(rule.max_gap)
    times = boxes["detected_at"].cast(pa.int64()).to_numpy()
    timeline = _build_sweep_timeline(
        times, [boxes[name].to_numpy() for name in _SLICE_KEY], max_gap
    )
    labels = _find_connected_components(
        timeline, [boxes[name].to_numpy() for name in CORNERS], rule
    )
    ids = boxes["detection_id"].to_numpy()
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    on_boundary = timeline >= timeline[-1] - max_gap
    labelled = _replace_columns(
        boxes, piece=min_ids[labels], on_seam=np.asarray(boxes["on_seam"]) | on_boundary
    )
    return labelled, _replace_columns(labelled, is_echo=on_boundary).filter(on_boundary)


def _label_tracklets(
    rule: LinkRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label sorted boxes batch by batch, carrying those in the final ``max_gap`` over to the next batch."""
    buffer, n_replicas = [], 0
    for batch in batches:
        buffer.append(batch)
        # Buffer at least as many new boxes as carried-over replicas to keep reprocessing cost linear.
        if sum(map(len, buffer)) >= 2 * n_replicas:
            labelled, replicas = _label_batch(pa.concat_batches(buffer), rule)
            buffer, n_replicas = [replicas], len(replicas)
            yield labelled
    if len(buffer) > 1:
        yield _label_batch(pa.concat_batches(buffer), rule)[0]


def _deduplicate_boxes(facts: DataFrame) -> DataFrame:
    """Reduce identical boxes to at most two weighted rows: the lowest id, and the highest representing the rest.

    Duplicates can only be linked through a neighbouring box. Whether the two rows end up in the same
    track therefore determines whether all duplicates share one track or each form their own.
    """
    first = struct(
        F.min("detection_id").alias("detection_id"),
        lit(1).cast("bigint").alias("weight"),
    )
    duplicates = struct(
        F.max("detection_id").alias("detection_id"), (count("*") - 1).alias("weight")
    )
    return (
        with_exact_corners(facts, "source_id", "class_id")
        .groupBy(*_BOX_KEY)
        .agg(
            count("*").alias("copies"), first.alias("first"), duplicates.alias("others")
        )
        .select(*_BOX_KEY, "copies", inline(array("first", "others")))
        .filter(col("weight") > 0)
    )


def _assign_time_slices(boxes: DataFrame, rule: LinkRule) -> DataFrame:
    """Add ``slice``. Boxes in a slice's first ``max_gap`` are flagged ``on_seam`` and replicated to the prior slice."""
    on_boundary = micros_into_bucket("detected_at", rule.slice_length) < to_micros(
        rule.max_gap
    )
    return (
        boxes.select(
            "*",
            on_boundary.alias("on_seam"),
            explode(lit([False, True])).alias("is_echo"),
        )
        .filter("on_seam OR NOT is_echo")
        .withColumn(
            "slice",
            time_bucket("detected_at", rule.slice_length) - col("is_echo").cast("int"),
        )
    )


def _salt_skewed_slices(
    sliced: DataFrame, facts: DataFrame, rule: LinkRule
) -> DataFrame:
    """Add the salt column ``share`` to split slices skewed by a stuck camera clock.

    Boxes with the same timestamp are never linked directly, so those of a hot timestamp can be hashed
    across salt buckets. The slice's other boxes are replicated to every bucket. A slice with several hot
    timestamps is hashed into parts instead, with one bucket per pair of parts, so any two boxes are co-located.
    """
    valid_facts = facts.filter("source_id IS NOT NULL AND class_id IS NOT NULL")
    bucket_counts = hot_keys(
        valid_facts, "concat_ws(' ', source_id, class_id, unix_micros(detected_at))"
    )
    if not bucket_counts:
        return sliced.withColumn("share", lit(0))
    hot_timestamps = facts.sparkSession.createDataFrame(
        [
            (*map(int, key.split()), n_buckets)
            for key, n_buckets in bucket_counts.items()
        ],
        "source_id bigint, class_id bigint, micros bigint, shares int",
    ).withColumn("detected_at", timestamp_micros("micros"))
    skewed_slices = (
        _assign_time_slices(hot_timestamps, rule)
        .groupBy("slice", "source_id", "class_id")
        .agg(
            F.max(struct("shares", "detected_at")).alias("crowd"),
            expr("if(count(*) > 1, int(sqrt(2 * sum(shares))) + 2, NULL) AS parts"),
        )
    )
    pairwise_salts = """transform(array_remove(sequence(0, parts - 1), part),
                                  other -> least(part, other) * parts + greatest(part, other))"""
    salts = f"""CASE WHEN crowd IS NULL THEN array(0) WHEN parts IS NOT NULL THEN {pairwise_salts}
                      WHEN detected_at != crowd.detected_at THEN sequence(0, crowd.shares - 1)
                      ELSE array(pmod(hash(detection_id), crowd.shares)) END"""
    return (
        # The shuffle partition count bounds the number of hot keys, and therefore the broadcast size.
        sliced.join(
            broadcast(skewed_slices), ["slice", "source_id", "class_id"], "left"
        )
        .selectExpr("*", "pmod(hash(detection_id), parts) AS part")
        .selectExpr(*sliced.columns, f"{salts} AS shares")
        .selectExpr("*", "posexplode(shares) AS (copy, share)")
        .withColumn("on_seam", expr("on_seam OR size(shares) > 1"))
        .withColumn("is_echo", expr("is_echo OR copy > 0"))
        .drop("shares", "copy")
    )


def _assign_track_ids(facts: DataFrame, rule: LinkRule) -> DataFrame:
    """Add ``track_id`` and ``centre_x`` to ``_deduplicate_boxes`` output. Rows with ``weight > 1`` keep ``corners``."""
    ship_library(facts.sparkSession)
    sliced = (
        _salt_skewed_slices(
            _assign_time_slices(_deduplicate_boxes(facts), rule), facts, rule
        )
        .withColumn("piece", col("detection_id"))
        .repartition(*_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY, "detected_at")
    )
    labelled = sliced.mapInArrow(partial(_label_tracklets, rule), sliced.schema)
    geometry_cols = {
        "corners": when(col("weight") > 1, struct(*CORNERS)),
        "centre_x": (col("x1") + col("x2")) / (2 * UNITS_PER_PIXEL),
    }
    tracklets = materialize(
        labelled.withColumns(geometry_cols).drop("slice", "share", *CORNERS)
    )
    boundary_boxes = tracklets.filter(
        col("on_seam") & (col("piece") != col("detection_id"))
    )
    components = connected_components(
        boundary_boxes.select("piece", "detection_id").toDF("a", "b")
    )
    return (
        tracklets.filter(~col("is_echo"))
        .join(components.withColumnRenamed("node", "piece"), "piece", "left")
        .withColumn("track_id", coalesce("component", "piece"))
    )


def object_tracks(facts: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE) -> DataFrame:
    """Assign each fact with a camera, class and box a ``track_id``, the lowest detection id in its track."""
    tracked = _assign_track_ids(facts, rule)
    shared_track = nullif("track_id", "detection_id").alias("shared_track")
    duplicate_groups = materialize(
        tracked.filter(col("weight") > 1)
        .select("*", "corners.*")
        .select(*_BOX_KEY, shared_track)
    )
    duplicates = with_exact_corners(facts, "source_id", "class_id").join(
        duplicate_groups, list(_BOX_KEY)
    )
    return (
        tracked.filter(col("copies") <= 2)
        .select("detection_id", "track_id")
        .unionByName(
            duplicates.select(
                "detection_id",
                coalesce("shared_track", "detection_id").alias("track_id"),
            )
        )
    )


def hourly_object_counts(
    facts: DataFrame, rule: LinkRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Compute track counts and dwell times per camera, class and track start hour."""
    dwell_micros = micros_between("first_seen", "last_seen")
    # Linked facts have different timestamps, so zero dwell time means unlinked facts; count each as one object.
    n_objects = F.sum(when(dwell_micros == 0, col("facts")).otherwise(1))
    return (
        _assign_track_ids(facts, rule)
        .groupBy("source_id", "class_id", "track_id")
        .agg(
            F.min("detected_at").alias("first_seen"),
            F.max("detected_at").alias("last_seen"),
            F.sum("weight").alias("facts"),
        )
        .groupBy("source_id", "class_id", hour_start("first_seen").alias("hour_bucket"))
        .agg(
            n_objects.alias("n_objects"),
            F.sum("facts").alias("n_detections"),
            (F.sum(dwell_micros) / (n_objects * 1e6)).alias("avg_dwell_seconds"),
            (F.max(dwell_micros) / 1e6).alias("max_dwell_seconds"),
        )
    )


def line_crossings(
    facts: DataFrame, line_x: float = FRAME_SIZE / 2, rule: LinkRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Count tracks that start and end on opposite sides of a vertical line, per camera, class and start hour.

    Only track endpoints are compared, so an object jittering around the line is not counted repeatedly.
    A centre exactly on the line is treated as being on the right.
    """
    position = struct("detected_at", (col("centre_x") >= line_x).alias("on_right"))
    return (
        _assign_track_ids(facts, rule)
        .groupBy("source_id", "class_id", "track_id")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter("first.on_right != last.on_right")
        .groupBy(
            "source_id",
            "class_id",
            hour_start("first.detected_at").alias("hour_bucket"),
        )
        .agg(
            count_if("last.on_right").alias("n_rightward"),
            count_if("first.on_right").alias("n_leftward"),
        )
    )
