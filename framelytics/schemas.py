"""Schemas and constraints for every table. The library never infers a schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_NAME_LENGTH = 100
FRAME_SIZE = 640


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns, partitioning and constraints.

    Parquet does not enforce constraints; ``operators.quality`` validates them. ``divided_by`` is the
    timestamp column whose UTC date is the partition key. ``natural_key`` should uniquely identify a
    row independently of its ``id_column``.
    """

    name: str
    columns: Mapping[str, str]
    id_column: str | None = None
    divided_by: str | None = None
    not_null: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    natural_key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


BBOX_COLUMNS = ("bbox_x", "bbox_y", "bbox_w", "bbox_h")

FACT_COLUMNS = {
    "detection_id": "bigint",
    "frame_id": "string",
    "detected_at": "timestamp",
    "class_id": "bigint",
    "source_id": "bigint",
    "confidence": "double",
    **dict.fromkeys(BBOX_COLUMNS, "double"),
}

# The topic message or recorded model call that produced a fact. Null for bulk-loaded facts.
# A class or stream name is retained only until it is registered in its dimension table.
LINEAGE_COLUMNS = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "call_id": "bigint",
    "box_index": "int",
    "cls": "bigint",
    "unregistered_class": "string",
    "unregistered_stream": "string",
}

CANDIDATES_SCHEMA = (
    "array<struct<x1:double,y1:double,x2:double,y2:double,conf:double,cls:bigint>>"
)
FINAL_BOXES_SCHEMA = "array<struct<box_index:int,cls:bigint,conf:double,x1:double,y1:double,x2:double,y2:double>>"

# Star schema tables.

DIM_CLASS = TableSpec(
    "dim_class",
    {"class_id": "bigint", "class_name": "string", "category": "string"},
    id_column="class_id",
    not_null=("class_id", "class_name"),
    max_length={"class_name": MAX_NAME_LENGTH, "category": 50},
    natural_key=("class_name",),
)

DIM_SOURCE = TableSpec(
    "dim_source",
    {"source_id": "bigint", "stream_name": "string", "created_at": "timestamp"},
    id_column="source_id",
    not_null=("source_id", "stream_name"),
    max_length={"stream_name": MAX_NAME_LENGTH},
    natural_key=("stream_name",),
)

DIM_TIME = TableSpec(
    "dim_time",
    {
        "time_id": "bigint",
        "full_ts": "timestamp",
        "hour": "int",
        "day": "int",
        "month": "int",
        "year": "int",
        "day_of_week": "string",
    },
    id_column="time_id",
    divided_by="full_ts",
    not_null=("time_id", "full_ts"),
    max_length={"day_of_week": 10},
    natural_key=("full_ts",),
)

DETECTION_EVENTS = TableSpec(
    "detection_events",
    FACT_COLUMNS | LINEAGE_COLUMNS,
    id_column="detection_id",
    divided_by="detected_at",
    not_null=("detection_id", "frame_id", "detected_at", "confidence"),
    max_length={"frame_id": MAX_NAME_LENGTH},
)

DETECTION_SUMMARY = TableSpec(
    "detection_summary",
    {
        "summary_id": "bigint",
        "hour_bucket": "timestamp",
        "class_name": "string",
        "total_count": "bigint",
        "avg_confidence": "double",
        "computed_at": "timestamp",
    },
    id_column="summary_id",
    divided_by="hour_bucket",
    not_null=("summary_id", "hour_bucket"),
    max_length={"class_name": MAX_NAME_LENGTH},
    natural_key=("hour_bucket", "class_name"),
)

STAR_SCHEMA = (DIM_CLASS, DIM_SOURCE, DIM_TIME, DETECTION_EVENTS, DETECTION_SUMMARY)

# Input tables.

STAGED_DETECTIONS = TableSpec("staged_detections", FACT_COLUMNS)

RAW_FRAMES = TableSpec(
    "raw_frames",
    {
        "msg_offset": "bigint",
        "msg_partition": "int",
        "topic": "string",
        "appended_at": "timestamp",
        "msg_key": "binary",
        "payload": "binary",
    },
    id_column="msg_offset",
)

MODEL_OUTPUTS = TableSpec(
    "model_outputs",
    {
        "call_id": "bigint",
        "batch_id": "bigint",
        "frame_id": "string",
        "filename": "string",
        "stream_name": "string",
        "detected_at": "timestamp",
        "scored_at": "timestamp",
        "model_name": "string",
        "latency_ms": "double",
        "boxes": CANDIDATES_SCHEMA,
    },
)

MODEL_CLASSES = TableSpec("model_classes", {"cls": "bigint", "class_name": "string"})
IMAGE_FILES = TableSpec(
    "image_files",
    {"file_path": "string", "modified_at": "timestamp", "content": "binary"},
)
LABEL_FILES = TableSpec("label_files", {"file_path": "string", "content": "string"})

INPUT_TABLES = (
    STAGED_DETECTIONS,
    RAW_FRAMES,
    MODEL_OUTPUTS,
    MODEL_CLASSES,
    IMAGE_FILES,
    LABEL_FILES,
)

# Rejected, quarantined and archived records, plus the consumer's call log and metrics.

REJECTED_FILES = TableSpec(
    "rejected_files", {"filename": "string", "reason": "string", "detail": "string"}
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {"file_path": "string", "line_no": "int", "line": "string", "reason": "string"},
)
REJECTED_FRAMES = TableSpec(
    "rejected_frames", {**RAW_FRAMES.columns, "reason": "string", "detail": "string"}
)
REJECTED_CALLS = TableSpec(
    "rejected_calls", {**MODEL_OUTPUTS.columns, "reason": "string"}
)
REJECTED_DETECTIONS = TableSpec(
    "rejected_detections", {**FACT_COLUMNS, "reason": "string"}
)

# Rows moved out of the fact table. ``move_no`` numbers each run that moved rows, so an interrupted run can be retried.
QUARANTINED_FACTS = TableSpec(
    "quarantined_facts",
    DETECTION_EVENTS.columns | {"reason": "string", "move_no": "bigint"},
)
ARCHIVED_FACTS = TableSpec(
    "archived_facts",
    DETECTION_EVENTS.columns | {"move_no": "bigint"},
    divided_by="detected_at",
)

# Model calls made by the consumer. ``class_names`` lists the classes of the final boxes, ordered by ``cls``.
RECORDED_CALLS = TableSpec(
    MODEL_OUTPUTS.name,
    {
        **MODEL_OUTPUTS.columns,
        "consumer_id": "string",
        "msg_partition": "int",
        "msg_offset": "bigint",
        "class_names": "array<string>",
    },
    id_column="call_id",
    divided_by="scored_at",
)

RUN_METRICS = TableSpec(
    "run_metrics",
    {
        "consumer_id": "string",
        "batch_id": "bigint",
        "experiment_name": "string",
        "run_name": "string",
        "newest_message_at": "timestamp",
        "n_messages": "bigint",
        "frames_scored": "bigint",
        "rows_written": "bigint",
        "avg_latency_ms": "double",
        "legacy_latency_ms": "double",
        "model_name": "string",
        "confidence_threshold": "double",
        "iou_threshold": "double",
        "partitions": (
            "array<struct<msg_partition:int,first_offset:bigint,last_offset:bigint,"
            "n_messages:bigint,n_rejected:bigint,rows_written:bigint>>"
        ),
    },
)

LOG_TABLES = (
    REJECTED_FILES,
    REJECTED_LINES,
    REJECTED_FRAMES,
    REJECTED_CALLS,
    REJECTED_DETECTIONS,
    QUARANTINED_FACTS,
    ARCHIVED_FACTS,
    RECORDED_CALLS,
    RUN_METRICS,
)

# Derived tables, each maintained by a single job.

# A frame keeps its row even if its latest call has no final boxes, so an older call cannot become current again.
CURRENT_BOXES = TableSpec(
    "current_boxes",
    {
        "frame_id": "string",
        "scored_at": "timestamp",
        "call_id": "bigint",
        "model_name": "string",
        "boxes": FINAL_BOXES_SCHEMA,
    },
    divided_by="scored_at",
)

FRAME_SKETCHES = TableSpec(
    "frame_sketches",
    {"class_name": "string", "sketch_date": "date", "frames": "binary"},
)

CALIBRATION = TableSpec(
    "calibration", {"model_name": "string", "curve": "array<double>"}
)

LIVE_SUMMARY = TableSpec(
    "live_summary",
    {
        "hour_bucket": "timestamp",
        "class_name": "string",
        "total_count": "bigint",
        "avg_confidence": "double",
    },
    divided_by="hour_bucket",
    natural_key=DETECTION_SUMMARY.natural_key,
)

CAMERA_STATUS = TableSpec(
    "camera_status",
    {
        "stream_name": "string",
        "n_calls": "bigint",
        "n_failed": "bigint",
        "last_seen": "timestamp",
        "last_frame_id": "string",
        "last_latency_ms": "double",
        "last_detections": "bigint",
    },
    natural_key=("stream_name",),
)

SLIDING_COUNTS = TableSpec(
    "sliding_counts",
    {
        "window_start": "timestamp",
        "source_id": "bigint",
        "window_end": "timestamp",
        "total": "bigint",
        "avg_confidence": "double",
        "confidence_units": "bigint",
    },
    divided_by="window_start",
)

DAILY_VISITS = TableSpec(
    "daily_visits",
    {
        "source_id": "bigint",
        "class_id": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "n_detections": "bigint",
        "max_confidence": "double",
    },
    divided_by="first_seen",
)

UNIQUE_FRAMES = TableSpec(
    "unique_frames",
    {**RAW_FRAMES.columns, "frame_id": "string", "stream_name": "string"},
)

UNIDENTIFIED_FRAMES = TableSpec("unidentified_frames", RAW_FRAMES.columns)

UNSCORED_FRAMES = TableSpec(
    "unscored_frames",
    {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "frame_id": "string",
        "appended_at": "timestamp",
    },
    divided_by="appended_at",
)

SCORED_FRAMES = TableSpec(
    "scored_frames",
    {"frame_id": "string", "scored_at": "timestamp"},
    divided_by="scored_at",
)

SCORED_PICTURES = TableSpec(
    "scored_pictures",
    {
        "filename": "string",
        "status": "string",
        "detail": "string",
        "width": "int",
        "height": "int",
        "n_detections": "bigint",
        "max_conf": "double",
        "boxes": FINAL_BOXES_SCHEMA,
        "latency_ms": "double",
    },
)

RENDERED_PICTURES = TableSpec(
    "rendered_pictures",
    {
        "filename": "string",
        "call_id": "bigint",
        "n_boxes": "bigint",
        "n_painted": "bigint",
        "content": "binary",
    },
    natural_key=("filename",),
)

DERIVED_TABLES = (
    RENDERED_PICTURES,
    CURRENT_BOXES,
    FRAME_SKETCHES,
    CALIBRATION,
    LIVE_SUMMARY,
    CAMERA_STATUS,
    SLIDING_COUNTS,
    DAILY_VISITS,
    UNIQUE_FRAMES,
    UNIDENTIFIED_FRAMES,
    UNSCORED_FRAMES,
    SCORED_FRAMES,
    SCORED_PICTURES,
)
