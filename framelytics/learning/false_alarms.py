"""Identify false positives from a box's confidence, shape and neighbouring candidates.

A detector proposes several overlapping boxes for a real object but rarely for noise, and a box next to
a higher-confidence one is often a duplicate detection. Non-maximum suppression discards these
signals; the features here preserve them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from framelytics.functions import Sql
from framelytics.functions.boxes import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    intersects,
    iou,
    postprocess_boxes,
)
from framelytics.functions.times import in_period
from framelytics.operators.annotations import annotations_by_picture
from framelytics.operators.evaluation import match_boxes
from framelytics.operators.skew import salted_join
from framelytics.sources.paths import SharedPath

_NEIGHBOUR_IOU = 0.3

_FEATURES = (
    "box.conf",
    "log1p(abs(box.x2 - box.x1))",
    "log1p(abs(box.y2 - box.y1))",
    "log1p(size(neighbours))",
    "coalesce(array_max(neighbours.iou), 0)",
    "if(array_max(neighbours.conf) > box.conf, 1, 0)",
)


def _neighbours(box: Sql) -> Sql:
    """Build SQL for the confidence and IoU of other same-class candidates overlapping ``box``, at any confidence."""
    overlaps = (
        f"other.cls = {box}.cls AND {intersects(box, 'other')} AND i != {box}.box_index"
    )
    scored = f"transform(filter(boxes, (other, i) -> {overlaps}), it -> struct(it.conf AS conf, {iou(box, 'it')} AS iou))"
    return f"filter({scored}, it -> it.iou > {_NEIGHBOUR_IOU}D)"


def build_box_examples(
    calls: DataFrame,
    label_files: DataFrame,
    score_from: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per post-processed box, with ``features`` computed only from its own call.

    ``is_false_alarm`` is the ground-truth label for annotated images and null otherwise. Calls before
    ``score_from`` are used only for training, so they are dropped unless they are annotated.
    """
    is_unmatched = "if(matches IS NULL, NULL, matches[turn].taken IS NULL)"
    box_structs = f"transform(kept, (box, turn) -> struct(box, {_neighbours('box')}, {is_unmatched}))"
    return (
        salted_join(
            calls, annotations_by_picture(label_files), ["filename"], "call_id", "left"
        )
        .filter(col("annotations").isNotNull() | in_period("detected_at", score_from))
        .selectExpr("*", f"{postprocess_boxes('boxes', thresholds)} AS kept")
        .selectExpr(
            "*",
            f"if(annotations IS NULL, NULL, {match_boxes('kept', 'annotations')}) AS matches",
        )
        .selectExpr("*", f"inline({box_structs}) AS (box, neighbours, is_false_alarm)")
        .selectExpr(
            "call_id",
            "detected_at",
            "box.box_index",
            "box.conf",
            "is_false_alarm",
            f"array({', '.join(_FEATURES)}) AS features",
        )
    )


def train_false_alarm_model(examples: DataFrame, path: str) -> None:
    """Fit and save a logistic regression on the labelled examples, provided both labels are present."""
    labelled = examples.filter(col("is_false_alarm").isNotNull()).select(
        col("is_false_alarm").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    if labelled.agg(F.min("label") < F.max("label")).first()[0]:
        LogisticRegression(maxIter=10, regParam=0.001).fit(labelled).save(path)


def score_false_alarms(examples: DataFrame, path: str) -> DataFrame:
    """Replace ``features`` with ``p_false_alarm``, falling back to ``1 - conf`` if no model exists at ``path``."""
    passthrough_columns = [name for name in examples.columns if name != "features"]
    if not SharedPath(examples.sparkSession, path).exists():
        return examples.select(
            *passthrough_columns, (1 - col("conf")).alias("p_false_alarm")
        )
    scored = LogisticRegressionModel.load(path).transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("p_false_alarm")
    )
