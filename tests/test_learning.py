"""Tests for the ML models: accuracy on held-out data, and behaviour with little or no training data."""

import json
import re
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from framelytics import schemas
from framelytics.learning import calibration, crops, false_alarms, forecast, shapes
from framelytics.plans import learning, models_sql, reports_sql
from framelytics.plans.snapshot import LAST_WEEK
from framelytics.runtime import materialize, session_settings
from tests import building
from tests.building import (
    NOW,
    make_timestamp,
    make_box,
    make_model_call,
    draw_rectangles,
    make_fact,
    encode_png,
)
from tests.comparing import (
    assert_matches_sql,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

RECENT_CALLS_SQL = (
    "(SELECT call_id, model_name FROM model_outputs WHERE detected_at >= '2025-03-10')"
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def compute_roc_auc(y_true, y_score):
    n_positives = y_true.sum()
    return (y_score.rank()[y_true].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~y_true).sum()
    )


def test_calibration_outperforms_raw_confidence_on_held_out_calls(spark, large_dir):
    result_df = learning.calibrate_confidence(spark, large_dir)
    expected_sql = f"""SELECT call_id, box_index, model_name, conf, outcome = 'hit' AS is_hit
                   FROM ({models_sql.MATCH_ANNOTATIONS}) JOIN {RECENT_CALLS_SQL} USING (call_id) WHERE outcome <> 'miss'"""
    assert_matches_sql(result_df, expected_sql, large_dir)
    pdf = pd.DataFrame(collect_dicts(result_df))
    assert ((pdf.p_hit - pdf.is_hit) ** 2).mean() < (
        (pdf.conf - pdf.is_hit) ** 2
    ).mean()
    assert pdf.p_hit.between(0, 1).all()
    assert (
        pdf.sort_values("conf")
        .groupby("model_name")
        .p_hit.is_monotonic_increasing.all()
    )


def test_calibration_is_monotonic_and_keeps_raw_confidence_for_unseen_model(spark):
    ddl = "model_name string, conf double, is_hit boolean"
    inverted_df = spark.createDataFrame(
        [("main", 0.5, True)] * 900 + [("main", 0.9, False)] * 900, ddl
    )
    boxes_df = spark.createDataFrame(
        [("main", pct / 100, True) for pct in range(101)] + [("new", 0.42, True)], ddl
    )
    scored_rows = collect_sorted_tuples(
        calibration.apply_calibration(
            boxes_df, calibration.fit_calibration(inverted_df)
        )
    )
    probabilities = [p_hit for model, _, _, p_hit in scored_rows if model == "main"]
    assert (
        probabilities == sorted(probabilities)
        and 0 <= probabilities[0] <= probabilities[-1] <= 1
    )
    assert (
        probabilities[50]
        == pytest.approx(probabilities[90])
        == pytest.approx(0.5, abs=0.05)
    )
    assert scored_rows[-1] == ("new", 0.42, True, 0.42)


def test_false_alarm_model_outperforms_raw_confidence_on_held_out_calls(
    spark, large_dir
):
    result_df = learning.false_alarm_classifier(spark, large_dir)
    expected_sql = f"""SELECT call_id, box_index, k.conf, outcome = 'false_alarm' AS is_false_alarm
                FROM ({models_sql.SUPPRESS_OVERLAPS}) k JOIN {RECENT_CALLS_SQL} USING (call_id)
                LEFT JOIN ({models_sql.MATCH_ANNOTATIONS}) USING (call_id, box_index)"""
    assert_matches_sql(result_df, expected_sql, large_dir)
    pdf = pd.DataFrame(collect_dicts(result_df))
    assert pdf.p_false_alarm.between(0, 1).all()
    labelled_pdf = pdf.dropna()
    y_true = labelled_pdf.is_false_alarm.astype(bool)
    assert (
        compute_roc_auc(y_true, labelled_pdf.p_false_alarm)
        > compute_roc_auc(y_true, 1 - labelled_pdf.conf) + 0.02
    )


def test_false_alarm_model_falls_back_to_confidence_without_annotations(
    spark, tmp_path
):
    calls_df = building.calls(
        spark,
        [
            make_model_call(1, [make_box(5, 5, 5, 5, 0.75)]),
            make_model_call(2, None),
            make_model_call(3, [], filename=None),
        ],
    )
    examples_df = false_alarms.build_box_examples(
        calls_df, building.make_df(spark, schemas.LABEL_FILES, []), NOW
    )
    false_alarms.train_false_alarm_model(examples_df, str(tmp_path / "model"))
    scored_df = false_alarms.score_false_alarms(examples_df, str(tmp_path / "model"))
    assert collect_sorted_tuples(
        scored_df, "call_id", "is_false_alarm", "p_false_alarm"
    ) == [(1, None, 0.25)]


@pytest.mark.parametrize(("scale", "least_accuracy"), [("sf0.01", 0.4), ("sf0.1", 0.6)])
def test_crop_classifier_meets_minimum_accuracy_on_held_out_images(
    spark, data_root, scale, least_accuracy
):
    pdf = pd.DataFrame(
        collect_dicts(learning.crop_classifier(spark, str(data_root / scale)))
    )
    assert not pdf.duplicated(["filename", "line_no"]).any()
    assert (pdf.true_cls == pdf.predicted_cls).mean() >= least_accuracy


@pytest.mark.parametrize(
    ("trained_on", "predicted"), [("false", None), ("true_cls = 999999999", 999999999)]
)
def test_crop_classifier_with_fewer_than_two_classes(
    spark, tmp_path, trained_on, predicted
):
    contents = {
        "a.jpg": encode_png(draw_rectangles((0, 0, 2, 2, 0), size=(3, 2))),
        "cut.jpg": building.RED_SQUARE[:40],
    }
    files = [
        {"file_path": path, "modified_at": NOW, "content": content}
        for path, content in contents.items()
    ]
    lines = "999999999 .5 .5 1 1\n1 1 1 .02 .02\n2 .5 .5 .015625 .5\nbroken"
    labels = [
        {"file_path": path, "content": lines}
        for path in ("a.txt", "cut.txt", "missing.txt")
    ]
    examples_df = crops.build_crop_examples(
        building.make_df(spark, schemas.IMAGE_FILES, files),
        building.make_df(spark, schemas.LABEL_FILES, labels),
    )
    crops.train_crop_classifier(examples_df.where(trained_on), str(tmp_path / "model"))
    predictions_df = crops.classify_crops(examples_df, str(tmp_path / "model"))
    assert collect_sorted_tuples(
        predictions_df, "filename", "line_no", "predicted_cls"
    ) == [("a.jpg", 1, predicted), ("a.jpg", 2, predicted)]


def test_shape_cluster_inertia_is_comparable_to_lloyds_algorithm(spark, snapshot):
    sizes_sql = (
        "SELECT bbox_w, bbox_h FROM detection_events WHERE bbox_w > 0 AND bbox_h > 0"
    )
    points = np.array(run_sql(sizes_sql, snapshot)[1])

    def assign_clusters(centroids):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances.argmin(axis=1), squared_distances.min(axis=1)

    reference_centroids = np.array(list(product([40.0, 120.0, 280.0], repeat=2)))
    for _ in range(10):
        assignments, _ = assign_clusters(reference_centroids)
        for cluster in set(assignments):
            reference_centroids[cluster] = points[assignments == cluster].mean(axis=0)

    clusters = np.array(
        collect_sorted_tuples(learning.box_shape_clusters(spark, snapshot))
    )
    assignments, squared_errors = assign_clusters(clusters[:, 1:3])
    assert clusters[:, 0].tolist() == list(
        range(1, min(9, len(np.unique(points, axis=0))) + 1)
    )
    assert clusters[:, 1:3].tolist() == sorted(clusters[:, 1:3].tolist())
    assert clusters[:, 3].tolist() == np.bincount(assignments).tolist()
    assert clusters[:, 4] == pytest.approx(np.bincount(assignments, squared_errors))
    assert squared_errors.sum() <= 1.05 * assign_clusters(reference_centroids)[1].sum()


def test_clustering_separates_similar_shapes_regardless_of_partitioning(spark):
    sizes = [(10.0, 20.0), (10.0, 20.0), (10.01, 20.0), (0.0, 5.0), (None, 5.0)]
    facts_df = building.facts(
        spark, [make_fact(n, box=(0.0, 0.0, *size)) for n, size in enumerate(sizes)]
    )
    expected = [(1, 10.0, 20.0, 2, 0.0), (2, 10.01, 20.0, 1, 0.0)]
    assert collect_sorted_tuples(shapes.cluster_box_shapes(facts_df)) == expected
    assert (
        collect_sorted_tuples(shapes.cluster_box_shapes(facts_df.repartition(3)))
        == expected
    )
    assert collect_sorted_tuples(shapes.cluster_box_shapes(facts_df.limit(0))) == []


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark, large_dir):
    counts = {
        (name, hour): total
        for hour, name, total, _ in run_sql(reports_sql.HOURLY_TOTALS, large_dir)[1]
    }
    pdf = pd.DataFrame(collect_dicts(learning.forecast_hourly_counts(spark, large_dir)))
    keys = list(zip(pdf.class_name, pdf.hour_bucket, strict=True))
    classes = {name for name, hour in counts if hour < LAST_WEEK}
    assert sorted(keys) == sorted(
        product(classes, (LAST_WEEK + timedelta(hours=n) for n in range(168)))
    )
    assert pdf.actual_count.tolist() == [counts.get(key, 0) for key in keys]

    history_hours = [LAST_WEEK - timedelta(hours=n) for n in range(1, 505)]
    means = {
        name: np.mean([counts.get((name, hour), 0) for hour in history_hours])
        for name in classes
    }
    last_week_counts = [
        counts.get((name, hour - timedelta(weeks=1)), 0) for name, hour in keys
    ]
    predictions = (pdf.forecast_count, last_week_counts, pdf.class_name.map(means))
    forecast_mse, *baseline_mses = (
        ((pdf.actual_count - prediction) ** 2).mean() for prediction in predictions
    )
    assert forecast_mse < min(baseline_mses)


def test_forecast_reproduces_daily_seasonality_and_ignores_future_facts(spark):
    daily_facts = [make_fact(day, make_timestamp("00:30", day)) for day in range(3, 10)]
    old_fact = make_fact(
        50, make_timestamp("12:00", 1) - timedelta(weeks=100), class_id=2
    )
    future_facts = [
        make_fact(100 + n, make_timestamp("12:00", 11), class_id=1 + n % 3)
        for n in range(30)
    ]
    classes_df = building.dim_class(spark, ("person", "car", "newcomer"))
    history_only_df, with_future_df = (
        forecast.forecast_hourly_counts(
            building.facts(spark, rows), classes_df, LAST_WEEK
        ).drop("actual_count")
        for rows in ([*daily_facts, old_fact], [*daily_facts, old_fact, *future_facts])
    )
    rows = collect_sorted_tuples(history_only_df)
    assert rows == collect_sorted_tuples(with_future_df) and len(rows) == 2 * 168
    for name, hour, count in rows:
        expected = name == "person" and hour.astimezone(LAST_WEEK.tzinfo).hour == 0
        assert count == pytest.approx(float(expected), abs=1e-3)
    assert sum(count for name, _, count in rows if name == "car") > 0


def test_twelve_large_shapes_yield_nine_clusters_regardless_of_partitioning(spark):
    facts_df = building.facts(
        spark,
        [
            make_fact(n, box=(0.0, 0.0, 700.0 + n * n, 900.0 + 31 * n))
            for n in range(12)
        ],
    )
    clusters = collect_sorted_tuples(shapes.cluster_box_shapes(facts_df))
    assert len(clusters) == 9 and clusters == collect_sorted_tuples(
        shapes.cluster_box_shapes(facts_df.repartition(5))
    )


def make_scattered_boxes_df(spark, n_boxes):
    size_exprs = (
        f"(10000 + pmod(hash(id, '{column}'), 3000)) / 100 AS {column}"
        for column in ("bbox_w", "bbox_h")
    )
    return spark.range(n_boxes, numPartitions=2).selectExpr(*size_exprs)


def test_shape_clustering_codegen_stays_below_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    boxes_df = make_scattered_boxes_df(spark, 12)
    original_collect = type(boxes_df).collect
    monkeypatch.setattr(
        type(boxes_df),
        "collect",
        lambda df: df.explain("codegen") or original_collect(df),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(shapes.cluster_box_shapes(boxes_df).collect()) == 9
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert min(method_sizes) > 0 and max(method_sizes) < 8000


def test_grid_cells_and_boundary_shapes_sum_to_exact_cluster_totals(spark):
    boxes_df = make_scattered_boxes_df(spark, 20_000).union(
        make_scattered_boxes_df(spark, 500)
    )
    points = np.array(collect_sorted_tuples(boxes_df))
    distinct_shapes_df = materialize(shapes._aggregate_shapes(boxes_df))
    centroid_sets = [
        [(105.0, 110.0), (115.0, 110.0), (120.5, 125.25)],
        [(100.0, 100.0), (100.0, 100.0), (130.0, 130.0)],
    ]
    members_df = shapes._assign_clusters(
        distinct_shapes_df, shapes._aggregate_cells(distinct_shapes_df), centroid_sets
    )
    totals_df = members_df.groupBy("search", "cluster_no").sum(
        "n_boxes", "bbox_w_units", "bbox_h_units"
    )
    expected = []
    for search_index, centroids in enumerate(centroid_sets):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for n in np.unique(assignments):
            expected.append(
                (
                    search_index,
                    n + 1,
                    (assignments == n).sum(),
                    *np.rint(points[assignments == n] * 100).sum(axis=0),
                )
            )
    assert collect_sorted_tuples(totals_df) == expected
    assert members_df.where("search = 0").count() < 0.2 * len(points)
    # Every cell nearest to the duplicated centroid is a distance tie, so its shapes are assigned individually.
    assert members_df.where("search = 1 AND cluster_no = 1").count() == len(
        np.unique(points[assignments == 0], axis=0)
    )


@pytest.mark.parametrize("far_shapes", [0, 1])
def test_shortlist_yields_same_initial_centroids_as_full_dataset(
    spark, monkeypatch, far_shapes
):
    outliers_df = spark.range(far_shapes).selectExpr(
        "9000D AS bbox_w", "9000D AS bbox_h"
    )
    distinct_shapes_df = materialize(
        shapes._aggregate_shapes(
            make_scattered_boxes_df(spark, 5_000).union(outliers_df)
        )
    )
    expected_centroids = shapes._init_centres(distinct_shapes_df, 3, seed=7)
    monkeypatch.setattr(shapes, "_SHORTLIST", 100)
    assert shapes._init_centres(distinct_shapes_df, 3, seed=7) == expected_centroids


def test_crop_classifier_does_not_limit_class_count(spark, tmp_path):
    examples_df = spark.range(2_100).selectExpr(
        "id AS true_cls", "array(double(id)) AS features"
    )
    crops.train_crop_classifier(examples_df, str(tmp_path))
    assert json.loads((tmp_path / "classes.json").read_text()) == list(range(2_100))
