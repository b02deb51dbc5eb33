"""Tests for connected components and object tracking across time slice and batch boundaries."""

import random
from fractions import Fraction

import numpy as np
import pytest

from framelytics.operators.components import connected_components
from framelytics.operators.tracks import (
    _iter_candidate_pairs,
    hourly_object_counts,
    line_crossings,
    object_tracks,
)
from framelytics.plans import scenes, scenes_sql
from framelytics.runtime import session_settings
from framelytics.schemas import DETECTION_EVENTS
from tests.awkward import write_snapshot
from tests.building import make_timestamp, make_fact, facts, add_seconds
from tests.comparing import assert_matches_sql, collect_sorted_tuples


def test_connected_components_converges_over_multiple_iterations(spark):
    nodes = random.Random(1).sample(range(-500, 500), 700)
    chain = sorted(nodes[:300])
    star = nodes[300:500]
    pairs = nodes[500:]
    components = [chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *components[2:],
        *components[2:5],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task=100
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component)) for component in components for node in component
    )


def test_slow_object_keeps_track_id_across_time_slices_and_midnight(spark):
    start = make_timestamp("23:50", 16)
    detections = [
        make_fact(
            1_000 - step, add_seconds(start, 2 * step), (step / 2, 0.0, 50.0, 50.0)
        )
        for step in range(600)
    ]
    assert set(
        collect_sorted_tuples(object_tracks(facts(spark, detections)), "track_id")
    ) == {(401,)}
    assert collect_sorted_tuples(hourly_object_counts(facts(spark, detections))) == [
        (1, 1, make_timestamp("23:00", 16), 1, 600, 1198.0, 1198.0)
    ]


def test_line_crossing_requires_track_to_end_on_opposite_side(spark):
    trajectories = {
        "08:00": [260, 275, 265, 270],
        "08:10": [275, 260],
        "08:20": [260, 280, 265],
    }
    positions = [
        (add_seconds(make_timestamp(start), step), x)
        for start, xs in trajectories.items()
        for step, x in enumerate(xs)
    ]
    detections_df = facts(
        spark,
        [
            make_fact(n, ts, (x, 0.0, 100.0, 100.0))
            for n, (ts, x) in enumerate(positions)
        ],
    )
    assert collect_sorted_tuples(line_crossings(detections_df)) == [
        (1, 1, make_timestamp("08:00"), 1, 1)
    ]


def test_duplicates_share_track_only_when_linked_by_another_detection(spark):
    unlinked = [make_fact(n, make_timestamp("08:00")) for n in (1, 2, 3)]
    linked = [
        *(make_fact(n, make_timestamp("09:00")) for n in (5, 6, 7)),
        make_fact(8, make_timestamp("08:59:58")),
    ]
    too_late = make_fact(9, make_timestamp("09:00:02.000001"))
    too_small = make_fact(10, make_timestamp("09:00:01"), (10.0, 10.0, 45.0, 100.0))
    track_ids = dict(
        collect_sorted_tuples(
            object_tracks(facts(spark, [*unlinked, *linked, too_late, too_small]))
        )
    )
    assert track_ids == {1: 1, 2: 2, 3: 3, 5: 5, 6: 5, 7: 5, 8: 5, 9: 9, 10: 10}


def test_tracks_are_independent_of_arrow_batch_size(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_sql(
            scenes.object_tracks(spark, awkward_dir),
            scenes_sql.OBJECT_TRACKS,
            awkward_dir,
        )


@pytest.mark.parametrize("second_crowd", [100, 600])
def test_splitting_skewed_timestamps_preserves_all_links(spark, tmp_path, second_crowd):
    randrange = random.Random(2).randrange
    timestamps = [make_timestamp("10:00")] * 1_200 + [
        make_timestamp("10:00:02")
    ] * second_crowd
    timestamps += [
        make_timestamp("09:59:59"),
        make_timestamp("10:00:03"),
        make_timestamp("10:00:05"),
    ] * 60
    rows = [
        make_fact(n, ts, (randrange(600), randrange(600), 16.0, 16.0))
        for n, ts in enumerate(timestamps)
    ]
    snapshot_dir = write_snapshot(tmp_path, {DETECTION_EVENTS: rows})
    assert_matches_sql(
        scenes.object_tracks(spark, snapshot_dir),
        scenes_sql.OBJECT_TRACKS,
        snapshot_dir,
    )


def get_candidate_pairs(timestamps, xy_min, xy_max, min_iou):
    return {
        pair
        for a, b in _iter_candidate_pairs(timestamps, [*xy_min, *xy_max], 2, min_iou)
        for pair in zip(a.tolist(), b.tolist())
    }


@pytest.mark.parametrize("min_iou", [Fraction(0), Fraction(9, 20), Fraction(4, 5)])
@pytest.mark.parametrize("longest", [4, 40, 4000])
def test_grid_candidates_include_all_linked_pairs(min_iou, longest):
    rng = np.random.default_rng(longest)
    timestamps = np.sort(rng.integers(0, 6, 700))
    xy_min = rng.integers(-10, 10, (2, 700))
    xy_max = xy_min + rng.integers(-1, longest, (2, 700))
    overlap_dims = np.minimum(xy_max[:, :, None], xy_max[:, None]) - np.maximum(
        xy_min[:, :, None], xy_min[:, None]
    )
    intersection = overlap_dims.clip(0).prod(axis=0)
    area = (xy_max - xy_min).prod(axis=0)
    exceeds_min_iou = (
        intersection * min_iou.denominator
        > (area[:, None] + area - intersection) * min_iou.numerator
    )
    linked_pairs = set(
        zip(
            *np.nonzero(
                exceeds_min_iou
                & (intersection > 0)
                & np.isin(timestamps - timestamps[:, None], [1, 2])
            )
        )
    )
    assert (
        set()
        != linked_pairs
        <= get_candidate_pairs(timestamps, xy_min, xy_max, min_iou)
    )


def test_candidate_pairs_are_limited_to_nearby_boxes_in_dense_frames():
    xy_min = np.random.default_rng(0).integers(0, 64_000, (2, 6000))
    assert (
        len(
            get_candidate_pairs(
                np.arange(6000) // 2000, xy_min, xy_min + 1600, Fraction(9, 20)
            )
        )
        < 5 * 6000
    )
    assert not get_candidate_pairs(np.arange(6000), xy_min, xy_min, Fraction(9, 20))
