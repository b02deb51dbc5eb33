"""Score image files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, coalesce, col, length, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from framelytics.functions.boxes import DEFAULT_THRESHOLDS, Thresholds
from framelytics.operators.detectors import Detector
from framelytics.operators.inference import detect_objects, prepare_executors
from framelytics.runtime import ensure_image_parallelism
from framelytics.sources.folders import IMAGE_PATTERN, filter_image_files
from framelytics.sources.tables import MicroBatch, Table
from framelytics.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch


def start_picture_scoring(
    files: DataFrame,
    detector: Detector,
    results: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pattern: str = IMAGE_PATTERN,
) -> StreamingQuery:
    """Append one ``SCORED_PICTURES`` row per non-empty image file, exactly once across restarts.

    ``files`` is a streaming DataFrame, e.g. from ``sources.folders.watch_folder``. ``status`` is 'ok'
    or the reason the image could not be scored.
    """
    prepare_executors(files.sparkSession)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        scored = detect_objects(
            ensure_image_parallelism(batch_df), detector, thresholds=thresholds
        ).withColumns(
            {
                "status": coalesce("reason", lit("ok")),
                "n_detections": when(col("reason").isNull(), size("boxes")),
                "max_conf": array_max("boxes.conf"),
            }
        )
        results.append(scored, batch=batch)

    return start_foreach_batch(
        filter_image_files(files, pattern).filter(length("content") > 0),
        process_batch,
        checkpoint,
        trigger,
    )
