"""A secondary classifier that predicts a box's class from its pixels and size."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrays_zip, col, get, inline, lit

from framelytics.functions.pictures import decode_picture
from framelytics.operators.annotations import annotations_by_picture
from framelytics.operators.inference import iter_pixel_arrays, prepare_executors
from framelytics.schemas import FRAME_SIZE
from framelytics.sources.paths import SharedPath

MIN_SIDE_PIXELS = 10

_BRIGHTNESS_THRESHOLD = 128
_FEATURE_LISTS = pa.list_(pa.list_(pa.float64()))


def _pixel_slice(low: float, high: float, length: int) -> slice:
    """Convert a range in normalised frame coordinates to a slice of at least one pixel along an image axis."""
    start = min(max(round(low * length / FRAME_SIZE), 0), length - 1)
    return slice(start, max(round(high * length / FRAME_SIZE), start + 1))


def extract_crop_features(pixels: np.ndarray, box: dict[str, float]) -> list[float]:
    """Return a crop's features: coarse colour histogram, mean of the dominant colour, shape and size."""
    crop = pixels[
        _pixel_slice(box["y1"], box["y2"], pixels.shape[0]),
        _pixel_slice(box["x1"], box["x2"], pixels.shape[1]),
    ]
    colours = (crop >= _BRIGHTNESS_THRESHOLD) @ np.array([1, 2, 4], np.uint8)
    histogram = np.bincount(colours.ravel(), minlength=8) / colours.size
    foreground = colours == (1 + histogram[1:].argmax() if histogram[0] < 1 else 0)
    mean_colour = crop[foreground].mean(axis=0) / 255
    corner_coverage = foreground[[0, 0, -1, -1], [0, -1, 0, -1]].mean()
    log_size = math.log(box["width"]), math.log(box["height"])
    return [
        *np.sqrt(histogram),
        *mean_colour,
        np.abs(mean_colour - 0.5).mean(),
        foreground.mean(),
        corner_coverage,
        *log_size,
    ]


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [
            (
                None
                if pixels is None
                else [extract_crop_features(pixels, box) for box in boxes]
            )
            for pixels, boxes in zip(
                iter_pixel_arrays(batch["picture"]),
                batch["annotations"].to_pylist(),
                strict=True,
            )
        ]
        yield batch.drop_columns("picture").append_column(
            "features", pa.array(features, _FEATURE_LISTS)
        )


def build_crop_examples(image_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Return one row of crop ``features`` per annotation that is large enough and has a decodable image.

    Annotations are grouped by image before the join, so each image is shuffled and decoded at most once.
    """
    prepare_executors(image_files.sparkSession)
    large_boxes = F.filter(
        "annotations",
        lambda box: (box.width > MIN_SIDE_PIXELS) & (box.height > MIN_SIDE_PIXELS),
    )
    annotated = (
        image_files.withColumnRenamed("file_path", "filename")
        .join(annotations_by_picture(label_files), "filename")
        .select(
            "filename",
            "modified_at",
            large_boxes.alias("annotations"),
            decode_picture("content").alias("picture"),
        )
    )
    output_template = annotated.drop("picture").withColumn(
        "features", lit(None).cast("array<array<double>>")
    )
    return (
        annotated.mapInArrow(_extract_batch_features, output_template.schema)
        .select(
            "filename", "modified_at", inline(arrays_zip("annotations", "features"))
        )
        .selectExpr(
            "filename",
            "modified_at",
            "annotations.line_no",
            "annotations.cls AS true_cls",
            "features",
        )
    )


def train_crop_classifier(examples: DataFrame, path: str) -> None:
    """Fit a multinomial logistic regression on all examples and save it with the class list."""
    classes = sorted(cls for (cls,) in examples.select("true_cls").distinct().collect())
    if len(classes) > 1:
        label = (
            array_position(lit(classes).cast("array<bigint>"), col("true_cls")) - 1
        ).alias("label")
        training = examples.select(label, array_to_vector("features").alias("features"))
        LogisticRegression(family="multinomial", maxIter=10, regParam=0.002).fit(
            training
        ).save(f"{path}/weights")
    SharedPath(examples.sparkSession, f"{path}/classes.json").write_bytes(
        json.dumps(classes).encode()
    )


def classify_crops(examples: DataFrame, path: str) -> DataFrame:
    """Replace ``features`` with ``predicted_cls``, which is null only if the training set had no classes."""
    classes = json.loads(
        SharedPath(examples.sparkSession, f"{path}/classes.json").read_bytes()
    )
    vectors = examples.withColumn("features", array_to_vector("features"))
    if len(classes) > 1:
        scored = LogisticRegressionModel.load(f"{path}/weights").transform(vectors)
    else:
        scored = vectors.withColumn("prediction", lit(0))
    predicted = get(lit(classes).cast("array<bigint>"), col("prediction").cast("int"))
    return scored.select(
        *(name for name in examples.columns if name != "features"),
        predicted.alias("predicted_cls"),
    )
