"""Pluggable object detectors that produce candidate boxes from an image's pixels."""

from __future__ import annotations

import ast
import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from framelytics.schemas import FRAME_SIZE
from framelytics.sources.paths import SharedPath

MAX_MODEL_BYTES = 1 << 30
_PADDING_GREY = 114

Model = Callable[[np.ndarray], np.ndarray]


class Detector(Protocol):
    """A picklable, hashable model factory. Each Python worker loads the model once and caches it.

    Implementations may also define ``class_names``, ordered by ``cls``.
    """

    name: str

    def load(self) -> Model:
        """Return a function that maps RGB bytes (height x width x 3) to rows of x1, y1, x2, y2, conf and cls."""


def own_vocabulary(spark: SparkSession, detector: Detector) -> DataFrame:
    """Build a vocabulary of ``cls`` and ``class_name`` from the detector's ``class_names``."""
    names = getattr(detector, "class_names", ())
    if not names:
        raise ValueError(
            f"the model {detector.name} does not name its classes; give them in a file"
        )
    return spark.createDataFrame(
        pa.table({"cls": np.arange(len(names)), "class_name": list(names)})
    )


@dataclass(frozen=True)
class BrightChannelDetector:
    """Detects the bounding box of the bright pixels in each colour channel.

    The class is the channel index, and the confidence is the fraction of bright pixels in the box. It
    needs no model file, so it can replace a trained detector while a deployment is set up or tested.
    """

    brightness: int = 128
    name: str = "bright-channel"
    class_names: tuple[str, ...] = ("red", "green", "blue")

    def load(self) -> Model:
        return self._detect

    def _detect(self, pixels: np.ndarray) -> np.ndarray:
        mask = pixels.transpose(2, 0, 1) >= self.brightness
        boxes = []
        for channel, (rows, columns) in enumerate(
            zip(mask.any(axis=2), mask.any(axis=1), strict=True)
        ):
            (ys,), (xs,) = rows.nonzero(), columns.nonzero()
            if ys.size:
                x1 = xs[0]
                y1 = ys[0]
                x2 = xs[-1] + 1
                y2 = ys[-1] + 1
                boxes.append(
                    (
                        x1,
                        y1,
                        x2,
                        y2,
                        np.count_nonzero(mask[channel]) / ((x2 - x1) * (y2 - y1)),
                        channel,
                    )
                )
        return np.array(boxes)


@dataclass(frozen=True)
class OnnxDetector:
    """A trained single-stage detector in ONNX format, run by ONNX Runtime.

    Its input is 1 x 3 x height x width, RGB from 0 to 1. Its first output is 1 x n x (5 + classes):
    for each candidate the centre and size in input pixels, the objectness and one score per class.
    """

    name: str
    digest: str
    weights: Broadcast[bytes] = field(compare=False, repr=False)
    threads: int = 1

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> OnnxDetector:
        """Read a model file and broadcast it to the executors."""
        file = SharedPath(spark, path)
        if file.size() > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
        weights = file.read_bytes()
        threads = int(spark.conf.get("spark.task.cpus", "1"))
        digest = hashlib.sha256(weights).hexdigest()
        return cls(
            PurePosixPath(path).stem,
            digest,
            spark.sparkContext.broadcast(weights),
            threads,
        )

    @property
    def class_names(self) -> tuple[str, ...]:
        """Class names from the ``names`` metadata entry (a list or an index-to-name mapping); empty if absent."""
        import onnxruntime

        session = onnxruntime.InferenceSession(
            self.weights.value, providers=["CPUExecutionProvider"]
        )
        names = ast.literal_eval(
            session.get_modelmeta().custom_metadata_map.get("names", "[]")
        )
        return (
            tuple(names[key] for key in sorted(names, key=int))
            if isinstance(names, dict)
            else tuple(names)
        )

    def load(self) -> Model:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(
            self.weights.value, options, onnxruntime.get_available_providers()
        )
        (model_input,) = session.get_inputs()
        height, width = (
            dim if isinstance(dim, int) else FRAME_SIZE for dim in model_input.shape[2:]
        )
        dtype = np.float16 if model_input.type == "tensor(float16)" else np.float32

        def detect(pixels: np.ndarray) -> np.ndarray:
            planes, scale, offset = letterbox(pixels, width, height)
            preds = session.run(
                None, {model_input.name: planes[None].astype(dtype, copy=False)}
            )[0][0]
            centre = (preds[:, :2] - offset) / scale
            half_size = preds[:, 2:4] / scale / 2
            corners = np.clip(
                [centre - half_size, centre + half_size], 0, pixels.shape[1::-1]
            )
            classes = preds[:, 5:].argmax(axis=1)
            return np.column_stack(
                [
                    *corners,
                    preds[:, 4] * preds[np.arange(len(preds)), 5 + classes],
                    classes,
                ]
            )

        return detect


def _resample_axis(planes: np.ndarray, length: int, axis: int) -> np.ndarray:
    """Resample one axis to ``length`` samples using linear interpolation."""
    input_length = planes.shape[axis]
    if input_length == length:
        return planes
    position = np.clip(
        (np.arange(length) + 0.5) * (input_length / length) - 0.5, 0, input_length - 1
    )
    weight, lower_index = np.modf(position.astype(np.float32))
    low = planes.take(lower_index.astype(np.intp), axis)
    high = planes.take(lower_index.astype(np.intp) + 1, axis, mode="clip")
    return low + (high - low) * weight.reshape(
        [-1 if dim == axis else 1 for dim in range(planes.ndim)]
    )


def letterbox(
    pixels: np.ndarray, width: int, height: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resize an image to fit a grey canvas, preserving its aspect ratio.

    Returns the canvas (3 x height x width, values from 0 to 1) and the image's scale and offset within it.
    """
    input_size = np.array(pixels.shape[1::-1])
    columns, rows = scaled_size = np.maximum(
        np.rint(input_size * min((width, height) / input_size)), 1
    ).astype(int)
    left, top = offset = ((width, height) - scaled_size) // 2
    planes = pixels.transpose(2, 0, 1) / np.float32(255)
    canvas = np.full((3, height, width), _PADDING_GREY / 255, np.float32)
    canvas[:, top : top + rows, left : left + columns] = _resample_axis(
        _resample_axis(planes, columns, 2), rows, 1
    )
    return canvas, scaled_size / input_size, offset
