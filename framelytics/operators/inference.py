"""Run a detector over a column of encoded images on the executors."""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from framelytics.functions.boxes import (
    CORNERS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    postprocess_boxes,
)
from framelytics.functions.java import java_functions
from framelytics.functions.pictures import decode_picture, install_codec
from framelytics.operators.detectors import Detector, Model
from framelytics.runtime import ship_library
from framelytics.schemas import CANDIDATES_SCHEMA

# Pixel data always fills an Arrow batch, and each task holds several off-heap copies of it. At the
# default of 64 MiB, eight tasks exhaust a small executor's direct memory.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "4m"

_NO_BOXES = np.empty((0, 6))
_INFERENCE_RESULT_SCHEMA = f"width int, height int, candidates {CANDIDATES_SCHEMA}, latency_ms double, error string"


class _InferenceResult(NamedTuple):
    candidates: np.ndarray = _NO_BOXES
    latency_ms: float | None = None
    error: str | None = None


def prepare_executors(spark: SparkSession) -> None:
    """Configure a session to parse messages and pass pixels to Python. Must be called before a stream starts."""
    java_functions(spark, "FrameMessage")
    install_codec(spark)
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def iter_pixel_arrays(images: pa.StructArray) -> Iterator[np.ndarray | None]:
    """Yield each ``decode_picture`` result as a zero-copy height x width x 3 byte array, or None if it is null."""
    widths, heights, planes = images.flatten()
    for width, height, data in zip(
        widths.to_pylist(), heights.to_pylist(), planes, strict=True
    ):
        if data.is_valid:
            yield np.frombuffer(data.as_buffer(), np.uint8).reshape(
                3, height, width
            ).transpose(1, 2, 0)
        else:
            yield None


@lru_cache(maxsize=4)
def _load_model(detector: Detector) -> Model:
    return detector.load()


def _score(
    model: Model, pixels: np.ndarray | None, min_confidence: float
) -> _InferenceResult:
    if pixels is None:
        return _InferenceResult()
    try:
        start_time = time.perf_counter()
        candidates = model(pixels)
        latency_ms = (time.perf_counter() - start_time) * 1000
        candidates = np.asarray(candidates, np.float64).reshape(-1, 6)
    except MemoryError:
        raise
    except Exception as error:
        return _InferenceResult(error=f"{type(error).__name__}: {error}")
    # A network proposes tens of thousands of boxes per frame, so drop low-confidence ones on the worker.
    candidates = candidates[candidates[:, 4] >= min_confidence]
    if not np.isfinite(candidates).all():
        return _InferenceResult(
            error="the detector returned a value that is not finite"
        )
    return _InferenceResult(candidates, latency_ms)


def _score_batch(
    model: Model, images: pa.StructArray, min_confidence: float
) -> pa.StructArray:
    results = [
        _score(model, pixels, min_confidence) for pixels in iter_pixel_arrays(images)
    ]
    *measures, classes = np.concatenate(
        [_NO_BOXES, *(result.candidates for result in results)]
    ).T
    candidates = pa.StructArray.from_arrays(
        [*measures, classes.astype(np.int64)], [*CORNERS, "conf", "cls"]
    )
    offsets = np.cumsum(
        [0, *(len(result.candidates) for result in results)], dtype=np.int32
    )
    widths, heights, _ = images.flatten()
    fields = {
        "width": widths,
        "height": heights,
        "candidates": pa.ListArray.from_arrays(offsets, candidates),
        "latency_ms": pa.array([result.latency_ms for result in results], pa.float64()),
        "error": pa.array([result.error for result in results], pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def detect_objects(
    df: DataFrame,
    detector: Detector,
    content: Column | str = "content",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    candidate_threshold: float | None = None,
) -> DataFrame:
    """Run inference and add ``width``, ``height``, the final ``boxes``, ``latency_ms``, ``reason`` and ``detail``.

    Each image is decoded and scored within one task, so pixels are never shuffled or stored.
    ``latency_ms`` covers only the model call. An image that cannot be scored keeps its row, with
    no boxes and the reason 'bad_image' or 'detector_failed'. A model that cannot load fails the job.
    If ``candidate_threshold`` is set, the pre-NMS ``candidates`` at or above that confidence are also added.
    """
    prepare_executors(df.sparkSession)
    min_confidence = (
        thresholds.confidence
        if candidate_threshold is None
        else min(candidate_threshold, thresholds.confidence)
    )

    def score_pictures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for images in batches:
            yield _score_batch(_load_model(detector), images, min_confidence)

    score_udf = arrow_udf(score_pictures, _INFERENCE_RESULT_SCHEMA).asNondeterministic()
    reason = "CASE WHEN scored.width IS NULL THEN 'bad_image' WHEN scored.error IS NOT NULL THEN 'detector_failed' END"
    return df.withColumn("scored", score_udf(decode_picture(content))).selectExpr(
        *df.columns,
        "scored.width",
        "scored.height",
        f"{postprocess_boxes('scored.candidates', thresholds)} AS boxes",
        *([] if candidate_threshold is None else ["scored.candidates"]),
        "scored.latency_ms",
        f"{reason} AS reason",
        "scored.error AS detail",
    )
