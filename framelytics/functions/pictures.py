"""JPEG and PNG functions that run in the executor JVMs using the JDK's built-in codecs.

Spark can decode image files but not image columns, so ``PictureCodec.java`` adds that. It is
compiled on first use by Janino, which ships with Spark, so a cluster needs no imaging library or
build step. Every image function returns null for bytes that are not a complete JPEG or PNG image.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    base64,
    concat_ws,
    lit,
    replace,
    struct,
    transform,
    try_to_binary,
)

from framelytics.functions.java import java_functions
from framelytics.functions.numbers import as_column
from framelytics.schemas import FRAME_SIZE

JPEG_QUALITY = 85


def install_codec(spark: SparkSession) -> JavaObject:
    return java_functions(spark, "PictureCodec")


def decode_picture(content: Column | str) -> Column:
    """Decode an image to ``struct<width, height, planes>``, where ``planes`` holds the bytes in planar RGB order."""
    return Column(install_codec(SparkSession.active()).decode(as_column(content)._jc))


def measure_picture(content: Column | str) -> Column:
    """Return ``struct<width, height, mean_red, mean_green, mean_blue>``, with channel means from 0 to 255."""
    return Column(install_codec(SparkSession.active()).measure(as_column(content)._jc))


def normalize_picture(
    content: Column | str,
    size: tuple[int, int] = (FRAME_SIZE, FRAME_SIZE),
    quality: int = JPEG_QUALITY,
) -> Column:
    """Resize the image to ``size`` (width, height), ignoring its aspect ratio, and encode it as an RGB JPEG."""
    return Column(
        install_codec(SparkSession.active()).normalize(
            as_column(content)._jc, *size, quality
        )
    )


def draw_boxes(content: Column | str, boxes: Column | str) -> Column:
    """Outline each of ``boxes`` in white and return ``struct<content, n_painted>``, with the image as a PNG.

    Corners are in normalised frame coordinates. They are scaled exactly, rounded down and clamped to the image bounds.
    """
    corners = concat_ws(
        " ",
        transform(boxes, lambda box: concat_ws(" ", box.x1, box.y1, box.x2, box.y2)),
    )
    return Column(
        install_codec(SparkSession.active()).outline(
            struct(content, corners)._jc, FRAME_SIZE
        )
    )


def to_base64(content: Column | str) -> Column:
    """Encode bytes as single-line base64. Spark's built-in function wraps lines at 76 characters."""
    return replace(base64(content), lit("\r\n"), lit(""))


def from_base64(text: Column | str) -> Column:
    """Return the decoded bytes, or null if ``text`` is not valid base64."""
    return try_to_binary(text, lit("base64"))
