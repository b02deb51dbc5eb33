"""Generate a synthetic snapshot that exercises edge cases.

Values are sampled from small pools, so ties, duplicates and exact threshold or boundary values are
common. Every nullable column contains many nulls, and each table is heavily skewed toward a
single key.
"""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from framelytics import schemas
from tests.building import (
    ABSENT,
    NOW,
    RED_SQUARE,
    make_arrow_table,
    make_timestamp,
    make_box,
    make_model_call,
    draw_rectangles,
    make_fact,
    make_payload,
    encode_png,
    make_topic_record,
)

CLASSES = [
    (1, "person", "human"),
    (2, "car", "vehicle"),
    (3, "Car ", "vehicle"),
    (5, "émeu", None),
    (8, "unused", "x"),
]
STREAMS = ["gate", "gate", "gate", "twice", "GATE", "東門", "unknown", "x" * 101, None]
NAMES = ["a", "a", "b", "c (2)", "d.v2", "empty", "sub/e", "unlabelled"]

# Deliberately malformed annotation lines and payloads.
BAD_LINES = [
    "",
    " \t",
    "# note",
    "0 .5 .5",
    "0 nan .5 .1 .1",
    "0 0,5 .5 .1 .1",
    "0 .5 .5 0 .1",
    "-1 .5 .5 .1 .1",
]
BAD_PAYLOADS = [
    None,
    b"",
    b"null",
    b"7",
    b"[{}]",
    b"\xff\xfe",
    b'{"frame_id": "cut',
    b'{"frame_id": "a"} junk',
]


def _facts(choice, first_id, count):
    base_times = [make_timestamp("23:59:58", day) for day in (1, 2, 8, 9, 16)]
    base_times += [
        make_timestamp("11:59:58", 16),
        make_timestamp("15:59:58"),
        make_timestamp("16:04:58"),
        make_timestamp("16:09:59"),
        make_timestamp("17:03:00"),
        make_timestamp("16:30", 10),
    ]
    for detection_id in range(first_id, first_id + count):
        x, y = (choice([0.0, 0.0, 16.0, 31.99, 55.0, 600.0, None]) for _ in "xy")
        yield make_fact(
            detection_id,
            choice(base_times)
            + timedelta(seconds=choice([0, 0.5, 2, 4, 4.000001, 34, 64.000001])),
            (
                x,
                y,
                choice([100.0, 100.0, 45.0, 64.0, 0.0]),
                choice([100.0, 100.0, 50.0]),
            ),
            frame_id=choice(
                [
                    "hot",
                    "hot",
                    "Hot",
                    "",
                    f"frame-{detection_id // 3}",
                    f"frame-{detection_id // 3}",
                ]
            ),
            class_id=choice([1, 1, 1, 2, 3, 5, 99, None]),
            source_id=choice([1, 1, 1, 2, 3, 77, None]),
            confidence=choice([0.5, 0.5001, 0.4, 1.0]),
        )


def _generate_staged_detections(choice):
    overrides = [{}] * 8 + [{name: None} for name in schemas.FACT_COLUMNS]
    overrides += [
        {"frame_id": "é" * 100},
        {"frame_id": "x" * 101},
        {"detected_at": NOW},
        {"detected_at": make_timestamp("17:06")},
    ]
    for row in _facts(choice, 1_450, 150):
        yield from (row | choice(overrides) for _ in range(choice([1, 1, 2, 3])))


def _calls(choice):
    def generate_candidate_box():
        x = choice([0.0, 0.0, 40.0, 80.0])
        y = choice([0.0, 0.0, 160.0])
        width = choice([160.0, 160.0, 80.0, 72.0, 10.375, 0.0])
        height = choice([160.0, 160.0, 80.0])
        return make_box(
            x,
            y,
            x + width,
            y + height,
            choice([0.25, 0.4, 0.40625, 0.5, 0.5, 0.9]),
            choice([0, 0, 0, 1, 2, 3, 40]),
        )

    for call_id in range(300):
        yield make_model_call(
            call_id,
            choice(
                [
                    None,
                    [],
                    *(
                        [generate_candidate_box() for _ in range(n_boxes)]
                        for n_boxes in (1, 2, 3, 5, 12)
                    ),
                ]
            ),
            batch_id=call_id // choice([3, 50]),
            frame_id=choice(
                [
                    "hot",
                    "hot",
                    None,
                    "x" * 101,
                    *(f"frame-{call_id // n}" for n in (2, 4, 8)),
                ]
            ),
            filename=choice(
                [*(f"{name}.jpg" for name in NAMES), "a.txt", "a.JPG", None]
            ),
            stream_name=choice(STREAMS),
            detected_at=choice(
                [
                    make_timestamp("10:00", 3),
                    make_timestamp("00:00", 10),
                    make_timestamp("23:55", 16),
                ]
            ),
            scored_at=choice(
                [
                    make_timestamp("23:55", 16),
                    make_timestamp("00:05"),
                    make_timestamp("00:05:00.000001"),
                    make_timestamp("12:00"),
                ]
            ),
            model_name=choice(["main", "main", "Second", "third"]),
            latency_ms=choice([None, 10.0, 12.5, 300.0]),
        )


def _generate_label_files(choice):
    def generate_line():
        centre = choice(["0.125", "1.875e-1", ".25"]), choice(["0.125", "0.375"])
        fields = [choice("0012"), *centre, ".25", choice([".25", "1"])]
        return (
            choice(["", " "])
            + choice([" ", " \t "]).join(fields)
            + choice(["", " ", "\r"])
        )

    for name in NAMES[1:-1]:
        lines = (
            []
            if name == "empty"
            else [
                choice([generate_line(), generate_line(), choice(BAD_LINES)])
                for _ in range(12)
            ]
        )
        yield {"file_path": f"{name}.txt", "content": "\n".join([*lines, ""])}
    yield {"file_path": "unlabelled.txt.bak", "content": generate_line()}


def _pick_image(choice):
    valid_images = [
        encode_png(draw_rectangles((0, 0, 8, 8, 1), (4, 4, 30, 20, 2))),
        encode_png(draw_rectangles()),
        encode_png(draw_rectangles((1, 1, 9, 9, 0))[..., 0]),
    ]
    return choice(
        [RED_SQUARE, RED_SQUARE, *valid_images, RED_SQUARE[:-5], b"", b"not a picture"]
    )


def _generate_raw_frames(choice):
    for offset in range(200):
        appended_at = choice(
            [
                make_timestamp("23:55", 16),
                make_timestamp("23:55:00.000001", 16),
                make_timestamp("00:00"),
                make_timestamp("00:05"),
                make_timestamp("11:00", 14),
            ]
        )
        sent_at = appended_at.timestamp()
        message = make_payload(
            _pick_image(choice),
            frame_id=choice(
                [
                    "hot",
                    "hot",
                    12,
                    None,
                    ABSENT,
                    "x" * 101,
                    *(f"frame-{offset // n}" for n in (1, 2, 4)),
                ]
            ),
            timestamp=choice(
                [
                    sent_at,
                    sent_at - 3600,
                    sent_at - 3600.25,
                    int(sent_at) + 5,
                    ABSENT,
                    None,
                    str(sent_at),
                    sent_at * 1000,
                ]
            ),
            stream=choice([*STREAMS, ABSENT]),
            relay=choice([ABSENT, {"stream": "inner", "timestamp": 0}]),
        )
        payload = choice([message] * 6 + [choice(BAD_PAYLOADS)])
        yield make_topic_record(
            offset // 2 + offset // 20 * 1_013, payload, appended_at, offset % 2
        )


def _generate_summary_rows(choice):
    hours = [
        make_timestamp("23:00", 1),
        make_timestamp("11:00", 16),
        make_timestamp("12:00", 16),
        make_timestamp("14:00", 16),
        make_timestamp("15:00"),
        make_timestamp("16:00"),
        make_timestamp("18:00"),
    ]
    for summary_id in range(1, 60):
        yield {
            "summary_id": summary_id,
            "hour_bucket": choice(hours),
            "class_name": choice(["person", "person", "car", "Car ", "émeu", None]),
            "total_count": choice([None, 0, 3, 8]),
            "avg_confidence": choice([None, 0.5]),
            "computed_at": choice([None, NOW]),
        }


def generate_tables(seed=7):
    choice = random.Random(seed).choice
    duplicate_facts = [
        make_fact(2_000 + n, make_timestamp("05:00", 5), frame_id="stuck")
        for n in range(400)
    ]
    image_paths = [
        *(f"{name}.jpg" for name in NAMES[1:]),
        "f.JPG",
        "g.png",
        *(f"still-{n}.jpg" for n in range(20)),
    ]
    return {
        schemas.DETECTION_EVENTS: [*_facts(choice, 1, 1_500), *duplicate_facts],
        schemas.STAGED_DETECTIONS: _generate_staged_detections(choice),
        schemas.MODEL_OUTPUTS: _calls(choice),
        schemas.LABEL_FILES: _generate_label_files(choice),
        schemas.RAW_FRAMES: _generate_raw_frames(choice),
        schemas.DETECTION_SUMMARY: _generate_summary_rows(choice),
        schemas.IMAGE_FILES: [
            {
                "file_path": path,
                "modified_at": make_timestamp("00:00", choice([9, 10])),
                "content": _pick_image(choice),
            }
            for path in image_paths
        ],
        schemas.MODEL_CLASSES: [
            {"cls": cls, "class_name": name}
            for cls, name in enumerate(["person", "car", "Car", "y" * 101])
        ],
        schemas.DIM_CLASS: [
            dict(zip(schemas.DIM_CLASS.columns, row, strict=True)) for row in CLASSES
        ],
        schemas.DIM_SOURCE: [
            {
                "source_id": source_id,
                "stream_name": name,
                "created_at": choice([None, NOW]),
            }
            for source_id, name in [
                (1, "gate"),
                (2, "twice"),
                (3, "twice"),
                (6, "idle"),
            ]
        ],
    }


def write_snapshot(output_dir, rows_by_table):
    for spec, rows in rows_by_table.items():
        write_spec = (
            schemas.STAGED_DETECTIONS if spec is schemas.DETECTION_EVENTS else spec
        )
        pq.write_table(
            make_arrow_table(write_spec, rows), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)
