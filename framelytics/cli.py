"""Command-line interface: ``python -m framelytics <command>``. Scheduling is left to an external scheduler."""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from framelytics import schemas
from framelytics.functions.boxes import DEFAULT_THRESHOLDS, Thresholds
from framelytics.jobs import (
    end_to_end,
    export,
    frames,
    loading,
    maintenance,
    retention,
    rollup,
    setup,
)
from framelytics.operators.detectors import (
    BrightChannelDetector,
    Detector,
    OnnxDetector,
)
from framelytics.operators.messages import DEFAULT_STREAM
from framelytics.operators.quality import DataQualityError
from framelytics.runtime import build_session
from framelytics.sources.database import Database
from framelytics.sources.folders import (
    IMAGE_PATTERN,
    read_folder,
    read_vocabulary,
    watch_folder,
)
from framelytics.sources.tables import Period, Table
from framelytics.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from framelytics.sources.warehouse import STORED_TABLES, Warehouse
from framelytics.streaming.batches import AVAILABLE_NOW, DEFAULT_TRIGGER
from framelytics.streaming.consumer import DEFAULT_EXPERIMENT, Consumer
from framelytics.streaming.following import LIVE_TABLES, start_live_table_refresh
from framelytics.streaming.pictures import start_picture_scoring
from framelytics.streaming.unique import start_unique_frames

Arguments = argparse.Namespace


def _create_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.topic_folder:
        return FolderTopic(
            spark,
            args.topic_folder,
            args.topic,
            max_bytes_per_batch=args.max_batch_bytes,
        )
    return KafkaTopic(
        spark, args.kafka, args.topic, max_messages_per_batch=args.max_batch_messages
    )


def _create_detector(spark: SparkSession, args: Arguments) -> Detector:
    return (
        OnnxDetector.from_file(spark, args.model)
        if args.model
        else BrightChannelDetector()
    )


def _create_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(args.confidence, args.iou)


def _create_consumer(warehouse: Warehouse, args: Arguments) -> Consumer:
    return Consumer(
        warehouse,
        _create_detector(warehouse.spark, args),
        read_vocabulary(warehouse.spark, args.classes) if args.classes else None,
        _create_thresholds(args),
        name=f"consumer-of-{args.topic}",
        experiment_name=args.experiment,
        record_from=args.record_from,
    )


def _read_parquet(spark: SparkSession, spec: schemas.TableSpec, path: str) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(path)


def _cmd_setup(warehouse: Warehouse, args: Arguments) -> None:
    """Create the missing tables and seed the dimensions."""
    setup.create_warehouse(warehouse)
    if args.stream:
        setup.seed_dim_source(warehouse, args.stream)
    if args.class_name:
        setup.seed_dim_class(warehouse, dict.fromkeys(args.class_name))


def _publish(warehouse: Warehouse, args: Arguments) -> None:
    """Publish a folder of images as frame messages."""
    files = read_folder(warehouse.spark, args.pictures, args.pattern)
    rejected = warehouse.table(schemas.REJECTED_FILES)
    frames.publish_frames(
        files,
        _create_topic(warehouse.spark, args),
        rejected,
        args.stream,
        pattern=args.pattern,
    )


def _cmd_consume(warehouse: Warehouse, args: Arguments) -> None:
    """Score the topic's frames and store their detections."""
    _create_consumer(warehouse, args).start(
        _create_topic(warehouse.spark, args), args.start, args.trigger
    ).awaitTermination()


def _cmd_dedupe(warehouse: Warehouse, args: Arguments) -> None:
    """Deduplicate frames by id into the warehouse's unique_frames folder topic."""
    unique = warehouse.table(schemas.UNIQUE_FRAMES)
    unidentified = warehouse.table(schemas.UNIDENTIFIED_FRAMES)
    checkpoint = warehouse.checkpoint(unique.spec.name)
    records = _create_topic(warehouse.spark, args).subscribe(args.start, checkpoint)
    start_unique_frames(
        records, unique, unidentified, checkpoint, args.trigger
    ).awaitTermination()


def _cmd_retry(warehouse: Warehouse, args: Arguments) -> None:
    """Republish quarantined messages to the topic."""
    frames.republish_rejected(
        warehouse.rejected_frames, _create_topic(warehouse.spark, args), args.reason
    )


def _cmd_reconsume(warehouse: Warehouse, args: Arguments) -> None:
    """Reprocess quarantined messages directly, bypassing the topic."""
    _create_consumer(warehouse, args).retry_rejected()


def _cmd_watch(warehouse: Warehouse, args: Arguments) -> None:
    """Score each image that arrives in a folder."""
    files = watch_folder(
        warehouse.spark, args.pictures, args.pattern, args.max_batch_bytes
    )
    results = warehouse.table(schemas.SCORED_PICTURES)
    checkpoint = warehouse.checkpoint(schemas.SCORED_PICTURES.name)
    settings = (args.trigger, _create_thresholds(args), args.pattern)
    start_picture_scoring(
        files, _create_detector(warehouse.spark, args), results, checkpoint, *settings
    ).awaitTermination()


def _cmd_render(warehouse: Warehouse, args: Arguments) -> None:
    """Draw the consumer's recorded boxes on a folder's images and write them to the rendered_pictures table."""
    files = read_folder(warehouse.spark, args.pictures, args.pattern)
    rendered = warehouse.table(schemas.RENDERED_PICTURES)
    rejected = warehouse.table(schemas.REJECTED_FILES)
    frames.render_detections(
        files, warehouse.calls.read(), rendered, rejected, _create_thresholds(args)
    )


def _cmd_live(warehouse: Warehouse, args: Arguments) -> None:
    """Keep a live table in sync with the fact table."""
    start_live_table_refresh(
        warehouse, STORED_TABLES[args.table], args.trigger
    ).awaitTermination()


def _cmd_quarantine(warehouse: Warehouse, args: Arguments) -> None:
    """Move the facts that fail the quality gate out of the fact table."""
    retention.quarantine_invalid_facts(warehouse, args.now)


def _cmd_archive(warehouse: Warehouse, args: Arguments) -> None:
    """Summarise the facts before a cutoff, and move them to an archive."""
    spec = schemas.ARCHIVED_FACTS
    archive = (
        Table(warehouse.spark, args.to, spec) if args.to else warehouse.table(spec)
    )
    retention.archive_old_facts(warehouse, archive, args.cutoff)


def _cmd_rollup(warehouse: Warehouse, args: Arguments) -> None:
    """Validate the facts and refresh the latest hours of the summary."""
    row_count = rollup.hourly_rollup(
        warehouse, args.now, timedelta(hours=args.lookback_hours)
    )
    print(f"{schemas.DETECTION_SUMMARY.name} has {row_count} rows")


def _cmd_backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Backfill the summary for a past time range."""
    rollup.backfill_summary(warehouse, args.start, args.end)


def _cmd_load_facts(warehouse: Warehouse, args: Arguments) -> None:
    """Validate and load facts from Parquet files."""
    loading.load_staged_detections(
        warehouse, _read_parquet(warehouse.spark, schemas.STAGED_DETECTIONS, args.path)
    )


def _cmd_load_calls(warehouse: Warehouse, args: Arguments) -> None:
    """Load recorded model calls from Parquet files."""
    calls = _read_parquet(warehouse.spark, schemas.MODEL_OUTPUTS, args.path)
    vocabulary = read_vocabulary(warehouse.spark, args.classes)
    if args.register:
        setup.register_classes(warehouse, calls, vocabulary, args.confidence)
        setup.register_sources(warehouse, calls)
    loading.load_model_outputs(warehouse, calls, vocabulary, _create_thresholds(args))


def _cmd_fill_time(warehouse: Warehouse, args: Arguments) -> None:
    """Add new detection timestamps to the time dimension."""
    setup.fill_dim_time(warehouse, args.since and Period(args.since))


def _cmd_relink(warehouse: Warehouse, args: Arguments) -> None:
    """Resolve missing dimension keys for facts whose class or stream was registered later."""
    maintenance.relink_facts(warehouse)


def _cmd_clean(warehouse: Warehouse, args: Arguments) -> None:
    """Deduplicate the fact table."""
    print(
        f"removed {maintenance.deduplicate_detections(warehouse.facts).count()} facts"
    )


def _cmd_compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact a table's small files into larger ones."""
    maintenance.compact(
        warehouse.table(STORED_TABLES[args.table]), args.since and Period(args.since)
    )


def _cmd_unused(warehouse: Warehouse, args: Arguments) -> None:
    """List the obsolete data folders that can be deleted."""
    for spec in STORED_TABLES.values():
        for folder in warehouse.table(spec).unused_folders(args.keep_versions):
            print(folder)


def _cmd_export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the summary and new classes, sources and facts to the database configured in the environment."""
    database = Database.from_environment(warehouse.spark)
    if database is None:
        raise SystemExit("set JDBC_URL or POSTGRES_HOST to name a database")
    export.export_to_database(warehouse, database, args.since and Period(args.since))
    print(
        f"the database's summary has {export.export_summary(warehouse, database)} rows"
    )


def _cmd_sql(warehouse: Warehouse, args: Arguments) -> None:
    """Query the warehouse's tables by name."""
    warehouse.sql(args.query).show(args.rows, truncate=False)


def _cmd_run(warehouse: Warehouse, args: Arguments) -> None:
    """Run setup, publish, consume and rollup on a folder of images, and print the leaderboard."""
    files = read_folder(warehouse.spark, args.pictures, args.pattern)
    topic = _create_topic(warehouse.spark, args)
    end_to_end.run_pipeline(
        files, topic, _create_consumer(warehouse, args), args.pattern
    ).show(100, truncate=False)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = ("topic", "model", "consumer", "boxes", "stream", "start", "pictures")
    parsers = {name: argparse.ArgumentParser(add_help=False) for name in names}
    topic, model, consumer, boxes, stream, start, pictures = parsers.values()
    topic.add_argument("--topic", default=os.environ.get("KAFKA_TOPIC", DEFAULT_TOPIC))
    topic.add_argument(
        "--kafka", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092")
    )
    topic.add_argument(
        "--topic-folder", help="keep the topic in this folder instead of Kafka"
    )
    topic.add_argument(
        "--max-batch-messages", type=int, help="the most that a batch reads from Kafka"
    )
    topic.add_argument(
        "--max-batch-bytes",
        type=int,
        help="the most that a batch reads from a folder topic",
    )
    model.add_argument(
        "--model",
        default=os.environ.get("MODEL_PATH"),
        help="an ONNX file; else the stand-in detector",
    )
    consumer.add_argument(
        "--classes", help="a text file of class names, in order; else the model's own"
    )
    consumer.add_argument(
        "--experiment",
        default=DEFAULT_EXPERIMENT,
        help="the name on every metrics record",
    )
    consumer.add_argument(
        "--record-from",
        type=float,
        default=0.01,
        help="the weakest candidates to record",
    )
    boxes.add_argument(
        "--confidence", type=float, default=DEFAULT_THRESHOLDS.confidence
    )
    boxes.add_argument("--iou", type=float, default=DEFAULT_THRESHOLDS.iou)
    stream.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"an interval, or {AVAILABLE_NOW}"
    )
    start.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="latest",
        help="on the first start only",
    )
    pictures.add_argument("pictures")
    pictures.add_argument(
        "--pattern", default=IMAGE_PATTERN, help="a glob such as '*.{jpg,png}'"
    )
    return parsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "framelytics", epilog="Times are ISO 8601, and UTC unless they name a zone."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder of the tables, on storage that executors share",
    )
    subparsers = parser.add_subparsers(required=True)
    parents = _build_parent_parsers()
    parse_time = datetime.fromisoformat

    def add_command(
        name: str, handler: Callable[[Warehouse, Arguments], None], *groups: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[parents[group] for group in groups]
        )
        subparser.set_defaults(run=handler)
        return subparser

    setup_parser = add_command("setup", _cmd_setup)
    setup_parser.add_argument(
        "--stream", action="append", help="a further stream to register"
    )
    setup_parser.add_argument(
        "--class-name", action="append", help="a further class to register"
    )
    add_command("publish", _publish, "topic", "pictures").add_argument(
        "--stream", default=DEFAULT_STREAM
    )
    add_command(
        "consume",
        _cmd_consume,
        "topic",
        "start",
        "model",
        "consumer",
        "boxes",
        "stream",
    )
    add_command("reconsume", _cmd_reconsume, "model", "consumer", "boxes").set_defaults(
        topic=schemas.REJECTED_FRAMES.name
    )
    add_command("dedupe", _cmd_dedupe, "topic", "start", "stream")
    add_command("retry", _cmd_retry, "topic").add_argument(
        "reason", nargs="+", help="such as ambiguous_source"
    )
    add_command(
        "watch", _cmd_watch, "model", "boxes", "stream", "pictures"
    ).add_argument("--max-batch-bytes", type=int)
    add_command("render", _cmd_render, "boxes", "pictures")
    add_command("live", _cmd_live, "stream").add_argument(
        "table", choices=[spec.name for spec in LIVE_TABLES]
    )
    add_command("quarantine", _cmd_quarantine).add_argument("--now", type=parse_time)
    archive_parser = add_command("archive", _cmd_archive)
    archive_parser.add_argument("cutoff", type=parse_time)
    archive_parser.add_argument(
        "--to", help="the archive's folder; else a table of the warehouse"
    )
    rollup_parser = add_command("rollup", _cmd_rollup)
    rollup_parser.add_argument("--now", type=parse_time)
    rollup_parser.add_argument("--lookback-hours", type=float, default=1)
    backfill_parser = add_command("backfill", _cmd_backfill)
    backfill_parser.add_argument("start", type=parse_time)
    backfill_parser.add_argument("end", type=parse_time)
    add_command("load-facts", _cmd_load_facts).add_argument("path")
    load_calls_parser = add_command("load-calls", _cmd_load_calls, "boxes")
    load_calls_parser.add_argument(
        "--classes",
        required=True,
        help="a text file of the model's class names, in order",
    )
    load_calls_parser.add_argument("path")
    load_calls_parser.add_argument(
        "--register",
        action="store_true",
        help="first register the classes and streams in them",
    )
    add_command("fill-time", _cmd_fill_time).add_argument(
        "--since", type=parse_time, help="leave out earlier facts"
    )
    add_command("relink", _cmd_relink)
    add_command("clean", _cmd_clean)
    compact_parser = add_command("compact", _cmd_compact)
    compact_parser.add_argument(
        "--table", choices=STORED_TABLES, default=schemas.DETECTION_EVENTS.name
    )
    compact_parser.add_argument(
        "--since", type=parse_time, help="leave earlier dates alone"
    )
    add_command("unused", _cmd_unused).add_argument(
        "--keep-versions", type=int, default=100
    )
    add_command("export", _cmd_export).add_argument(
        "--since", type=parse_time, help="leave out earlier facts"
    )
    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--rows", type=int, default=100)
    add_command("run", _cmd_run, "topic", "model", "consumer", "boxes", "pictures")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if the quality gate fails, otherwise 0."""
    args = build_parser().parse_args(argv)
    try:
        args.run(Warehouse(spark or build_session(), args.warehouse), args)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
