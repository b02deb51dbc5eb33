"""Test data builders for rows with sensible defaults, images and messages."""

import base64
import json
import struct
import zlib
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framelytics import schemas

NOW = datetime(2025, 3, 17, 17, 5, tzinfo=UTC)
ABSENT = object()


def make_timestamp(time_of_day, day=17):
    """Build a UTC timestamp on a day in March 2025 from a time such as '09:30' or '09:30:00.5'."""
    return datetime.fromisoformat(f"2025-03-{day:02d} {time_of_day}+00:00")


def add_seconds(timestamp, seconds):
    return timestamp + timedelta(seconds=seconds)


def make_arrow_table(spec, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(spec.ddl))
    )


def make_df(spark, spec, rows):
    """Build a DataFrame with the schema of ``spec`` from dicts. Missing keys become nulls."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def make_fact(
    detection_id, detected_at=NOW, box=(10.0, 10.0, 100.0, 100.0), **overrides
):
    defaults = {
        "frame_id": f"frame-{detection_id}",
        "class_id": 1,
        "source_id": 1,
        "confidence": 0.5,
    }
    bbox = dict(zip(schemas.BBOX_COLUMNS, box, strict=True))
    return {
        "detection_id": detection_id,
        "detected_at": detected_at,
        **defaults,
        **bbox,
        **overrides,
    }


def facts(spark, rows):
    return make_df(spark, schemas.STAGED_DETECTIONS, rows)


def make_box(x1, y1, x2, y2, conf=0.9, cls=0):
    return {"x1": x1, "y1": y1, "x2": x2, "y2": y2, "conf": conf, "cls": cls}


def make_model_call(call_id, boxes, **overrides):
    defaults = {
        "batch_id": 0,
        "frame_id": f"frame-{call_id}",
        "filename": "a.jpg",
        "stream_name": "gate",
        "detected_at": NOW,
        "scored_at": NOW,
        "model_name": "main",
        "latency_ms": 10.0,
    }
    return {"call_id": call_id, "boxes": boxes, **defaults, **overrides}


def calls(spark, rows):
    return make_df(spark, schemas.MODEL_OUTPUTS, rows)


def vocabulary(spark, names=("person", "car", "trolley")):
    return make_df(
        spark,
        schemas.MODEL_CLASSES,
        ({"cls": cls, "class_name": name} for cls, name in enumerate(names)),
    )


def dim_class(spark, names=("person", "car")):
    return make_df(
        spark,
        schemas.DIM_CLASS,
        ({"class_id": n, "class_name": name} for n, name in enumerate(names, 1)),
    )


def dim_source(spark, names=("gate", "twice", "twice")):
    return make_df(
        spark,
        schemas.DIM_SOURCE,
        ({"source_id": n, "stream_name": name} for n, name in enumerate(names, 1)),
    )


def draw_rectangles(*rectangles, size=(32, 24)):
    """Draw rectangles (x1, y1, x2, y2, channel) at full intensity on a black RGB image."""
    pixels = np.zeros((size[1], size[0], 3), np.uint8)
    for x1, y1, x2, y2, channel in rectangles:
        pixels[y1:y2, x1:x2, channel] = 255
    return pixels


def encode_png(pixels):
    """Encode pixels as a greyscale, greyscale-alpha, RGB or RGBA PNG, depending on the channel count."""
    pixels = np.atleast_3d(pixels).astype(np.uint8)
    height, width, channels = pixels.shape
    chunks = [
        (
            b"IHDR",
            struct.pack(
                ">IIBBBBB",
                width,
                height,
                8,
                {1: 0, 2: 4, 3: 2, 4: 6}[channels],
                0,
                0,
                0,
            ),
        ),
        (b"IDAT", zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks
    )


RED_SQUARE = encode_png(draw_rectangles((4, 6, 14, 16, 0)))


def make_payload(image_bytes=RED_SQUARE, **overrides):
    """Build the JSON payload of a frame message, omitting keys set to ``ABSENT``."""
    defaults = {
        "frame_id": "frame",
        "filename": "a.jpg",
        "timestamp": NOW.timestamp(),
        "stream": "gate",
    }
    fields = {
        **defaults,
        "image_b64": base64.b64encode(image_bytes).decode(),
        **overrides,
    }
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    ).encode()


def make_topic_record(offset, payload, appended_at=NOW, partition=0):
    metadata = {"topic": "raw-frames", "msg_partition": partition, "msg_offset": offset}
    return {**metadata, "appended_at": appended_at, "payload": payload}


def make_topic_df(spark, payloads, first_offset=0):
    return make_df(
        spark,
        schemas.RAW_FRAMES,
        (
            make_topic_record(*offset_and_payload)
            for offset_and_payload in enumerate(payloads, first_offset)
        ),
    )
