"""Tests for the image codec and the folder readers."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from framelytics import schemas
from framelytics.functions.pictures import (
    decode_picture,
    from_base64,
    measure_picture,
    normalize_picture,
    to_base64,
)
from framelytics.jobs.frames import render_detections
from framelytics.sources import folders
from tests.building import (
    RED_SQUARE,
    make_timestamp,
    make_box,
    make_model_call,
    calls,
    draw_rectangles,
    make_df,
    encode_png,
)
from tests.comparing import collect_dicts, collect_sorted_tuples

NOISE_PIXELS = np.random.default_rng(0).integers(0, 256, (9, 13, 4), np.uint8)


def apply(spark, column_fn, *contents):
    df = spark.createDataFrame([(content,) for content in contents], "content binary")
    return [
        row["it"]
        for row in collect_dicts(df.select(column_fn(F.col("content")).alias("it")))
    ]


def to_pixel_array(decoded):
    return (
        np.frombuffer(decoded["planes"], np.uint8)
        .reshape(3, decoded["height"], -1)
        .transpose(1, 2, 0)
    )


@pytest.mark.parametrize(
    ("channels", "as_rgb"),
    [(1, [0, 0, 0]), (2, [0, 0, 0]), (3, [0, 1, 2]), (4, [0, 1, 2])],
)
def test_decode_expands_grayscale_to_rgb_and_ignores_alpha(spark, channels, as_rgb):
    content = encode_png(NOISE_PIXELS[..., :channels])
    expected = NOISE_PIXELS[..., as_rgb]
    assert np.array_equal(
        to_pixel_array(*apply(spark, decode_picture, content)), expected
    )
    (stats,) = apply(spark, measure_picture, content)
    assert list(stats.values()) == pytest.approx([13, 9, *expected.mean(axis=(0, 1))])


def test_jpeg_decoding_matches_spark_image_source(spark, tmp_path):
    (jpeg,) = apply(
        spark,
        lambda content: normalize_picture(content, (40, 30)),
        encode_png(NOISE_PIXELS),
    )
    (tmp_path / "noise.jpg").write_bytes(jpeg)
    bgr = spark.read.format("image").load(str(tmp_path)).first().image.data
    expected = np.frombuffer(bgr, np.uint8).reshape(30, 40, 3)[..., ::-1]
    assert np.array_equal(to_pixel_array(*apply(spark, decode_picture, jpeg)), expected)


def test_rejects_images_truncated_at_any_offset(spark):
    (jpeg,) = apply(
        spark,
        lambda content: normalize_picture(content, (24, 24)),
        encode_png(NOISE_PIXELS),
    )
    # Deliberately truncated copies of synthetic images.
    truncated = [
        content[:length]
        for content in (jpeg, RED_SQUARE)
        for length in range(len(content))
    ]
    assert not any(
        apply(
            spark,
            measure_picture,
            *truncated,
            None,
            b"GIF89a" + bytes(40),
            jpeg[:-60] + b"\xff\xd9",
        )
    )
    assert all(
        apply(
            spark,
            measure_picture,
            jpeg,
            RED_SQUARE,
            jpeg + b"trailer",
            RED_SQUARE + b"trailer",
        )
    )


def test_rejects_forged_header_with_oversized_dimensions(spark):
    header = b"IHDR" + struct.pack(">II", 20_000, 20_000) + RED_SQUARE[24:29]
    forged_png = (
        RED_SQUARE[:12]
        + header
        + struct.pack(">I", zlib.crc32(header))
        + RED_SQUARE[33:]
    )
    assert apply(spark, decode_picture, forged_png) == [None]


def test_large_images_decode_unless_forged_or_truncated(spark):
    header = b"IHDR" + struct.pack(">II", 9_000, 9_000) + RED_SQUARE[24:29]
    padded_forged_png = (
        RED_SQUARE[:12]
        + header
        + struct.pack(">I", zlib.crc32(header))
        + RED_SQUARE[33:]
        + bytes(10**5)
    )
    large_png = encode_png(np.zeros((4_100, 4_100)))
    (jpeg,) = apply(
        spark, lambda content: normalize_picture(content, (4_100, 4_100)), RED_SQUARE
    )
    results = apply(
        spark,
        measure_picture,
        encode_png(np.zeros((1, 65_537))),
        large_png,
        jpeg,
        padded_forged_png,
        jpeg[:-999],
    )
    assert [stats and stats["width"] for stats in results] == [
        65_537,
        4_100,
        4_100,
        None,
        None,
    ]


def make_four_band_jpeg(band_values, color_transform):
    """Build a synthetic JPEG with one uniform 8 x 8 block per band."""

    def make_segment(marker, data):
        return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data

    bits = ""
    for level in (value - 128 for value in band_values):
        size = abs(level).bit_length()
        bits += (
            f"{size:04b}"
            + (
                f"{level if level > 0 else level + 2**size - 1:0{size}b}"
                if size
                else ""
            )
            + "0"
        )
    bits += "1" * (-len(bits) % 8)
    parts = [
        make_segment(0xEE, b"Adobe" + bytes([0, 100, 0, 0, 0, 0, color_transform])),
        make_segment(0xDB, bytes([0] + [8] * 64)),
        make_segment(
            0xC0,
            bytes(
                [
                    8,
                    0,
                    8,
                    0,
                    8,
                    4,
                    *(byte for band in range(1, 5) for byte in (band, 0x11, 0)),
                ]
            ),
        ),
        make_segment(0xC4, bytes([0, 0, 0, 0, 9, *[0] * 12, *range(9)])),
        make_segment(0xC4, bytes([0x10, 1, *[0] * 16])),
        make_segment(0xDA, bytes([4, 1, 0, 2, 0, 3, 0, 4, 0, 0, 63, 0])),
        int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
    ]
    return b"\xff\xd8" + b"".join(parts) + b"\xff\xd9"


def test_cmyk_and_ycck_jpegs_decode_to_rgb(spark):
    cmyk = make_four_band_jpeg([255, 102, 0, 200], 0)
    ycck = make_four_band_jpeg([76, 85, 255, 255], 2)
    rgb_values = [
        to_pixel_array(decoded)[3, 3].tolist()
        for decoded in apply(spark, decode_picture, cmyk, ycck)
    ]
    assert rgb_values == [[200, 80, 0], pytest.approx([0, 255, 255], abs=1)]


def test_renders_final_boxes_from_latest_model_call_at_exact_pixels(spark, warehouse):
    contents = {
        "a.jpg": encode_png(draw_rectangles(size=(100, 64))),
        "bare.jpg": RED_SQUARE,
        "junk.jpg": b"x",
        "unscored.jpg": b"",
    }
    files_df = make_df(
        spark,
        schemas.IMAGE_FILES,
        ({"file_path": path, "content": content} for path, content in contents.items()),
    )
    model_calls = [
        make_model_call(
            1,
            [
                make_box(19.2, 20, 640, 59.99),
                make_box(0, 0, 300, 300, conf=0.1),
                make_box(0, 630, 0, 630, cls=1),
            ],
        ),
        make_model_call(2, [make_box(0, 0, 99, 99)], scored_at=make_timestamp("09:00")),
        make_model_call(3, None),
        *(
            make_model_call(n, [], filename=name)
            for n, name in ((4, "bare.jpg"), (5, "junk.jpg"))
        ),
    ]
    rendered_table = warehouse.table(schemas.RENDERED_PICTURES)
    rejected_table = warehouse.table(schemas.REJECTED_FILES)
    render_detections(
        files_df, calls(spark, model_calls), rendered_table, rejected_table
    )
    expected = draw_rectangles(size=(100, 64))
    expected[[2, 5], 3:] = expected[2:6, [3, 99]] = expected[63, 0] = 255
    rendered_rows = collect_sorted_tuples(rendered_table.read())
    assert [row[:4] for row in rendered_rows] == [
        ("a.jpg", 1, 2, np.count_nonzero(expected) // 3),
        ("bare.jpg", 4, 0, 0),
    ]
    assert np.array_equal(
        to_pixel_array(*apply(spark, decode_picture, rendered_rows[0][4])), expected
    )
    assert collect_sorted_tuples(rejected_table.read(), "filename", "reason") == [
        ("junk.jpg", "bad_image")
    ]


@pytest.mark.parametrize("size", [(80, 20), (2_000, 1_200), (640, 640), (40, 3_000)])
def test_normalize_resizes_to_frame_and_preserves_relative_positions(spark, size):
    width, height = size
    content = encode_png(
        draw_rectangles((width // 4, height // 2, width // 2, height, 1), size=size)
    )
    pixels = to_pixel_array(
        *apply(spark, lambda col: decode_picture(normalize_picture(col)), content)
    )
    ys, xs = np.nonzero(pixels[..., 1] >= 128)
    assert pixels.shape == (640, 640, 3)
    assert [xs.min(), ys.min(), xs.max() + 1, ys.max() + 1] == pytest.approx(
        [160, 320, 320, 640], abs=1
    )


def test_downscaling_averages_fine_detail(spark):
    stripes = np.tile(np.array([255, 0, 0, 0, 0], np.uint8), (10, 640))
    (stats,) = apply(
        spark, lambda col: measure_picture(normalize_picture(col)), encode_png(stripes)
    )
    assert stats["mean_red"] == pytest.approx(51, abs=1)


def test_base64_has_no_line_breaks_and_invalid_input_decodes_to_null(spark):
    content = bytes(range(256))
    assert apply(spark, lambda col: to_base64(col).rlike(r"\s"), content) == [False]
    assert apply(spark, lambda col: from_base64(to_base64(col)), content) == [content]
    assert apply(
        spark, lambda col: from_base64(col.cast("string")), b"a", b"%%% lost %%%"
    ) == [None, None]


def test_folder_reads_filter_by_glob_and_are_not_recursive(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    for name in (
        "a (2).v2.jpg",
        "50% café.jpg",
        "b.JPG",
        "c.jpeg",
        "a.txt",
        "archive/d.jpg",
    ):
        (tmp_path / name).write_text(name)
    images_df = folders.filter_image_files(folders.read_folder(spark, tmp_path))
    assert collect_sorted_tuples(images_df, "filename", "content") == [
        (filename, filename.encode()) for filename in ("50% café.jpg", "a (2).v2.jpg")
    ]
    assert collect_sorted_tuples(folders.read_label_folder(spark, tmp_path)) == [
        ("a.txt", "a.txt")
    ]


def test_reads_empty_and_underscore_prefixed_files(spark, tmp_path):
    contents = {"_DSC 0001.jpg": b"a", "b.png": b"b", "empty.jpg": b""}
    for name, content in (contents | {"_SUCCESS": b""}).items():
        (tmp_path / name).write_bytes(content)
    images_df = folders.filter_image_files(
        folders.read_folder(spark, tmp_path, "*.{jpg,png}"), "*.{jpg,png}"
    )
    assert dict(collect_sorted_tuples(images_df, "filename", "content")) == contents


def test_vocabulary_is_indexed_by_line_number(spark, tmp_path):
    (tmp_path / "classes.txt").write_bytes(b"person\r\ntraffic cone\n")
    assert collect_sorted_tuples(
        folders.read_vocabulary(spark, tmp_path / "classes.txt")
    ) == [(0, "person"), (1, "traffic cone")]
