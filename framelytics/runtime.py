"""Spark runtime utilities: session setup, shared temporary storage and code distribution to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import accumulate
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from framelytics.sources.paths import ManagedFolder, SharedPath

T = TypeVar("T")

BATCH_BYTES_PER_CORE = 32 << 20
ROW_NUMBER = "row_no"

# monotonically_increasing_id() stores the per-partition row index in this many low bits, below the partition ID.
_ROW_BITS = 33

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Image rows are large, so the default batch size of 4,096 can exhaust the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "framelytics") -> SparkSession:
    """Get or create a Spark session with the library's settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def once_per_application(prepare: Callable[..., T]) -> Callable[..., T]:
    """Cache the result of ``prepare(spark, ...)``, keyed by Spark application ID and arguments."""
    cache: dict[tuple, T] = {}
    lock = threading.Lock()

    @wraps(prepare)
    def wrapper(spark: SparkSession, *args: Hashable) -> T:
        key = (spark.sparkContext.applicationId, *args)
        with lock:
            if key not in cache:
                cache[key] = prepare(spark, *args)
            return cache[key]

    return wrapper


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="framelytics-"))
    return context.getCheckpointDir()


@once_per_application
def _temp_root(spark: SparkSession, shared: str) -> ManagedFolder:
    root = ManagedFolder(SharedPath(spark, shared), "framelytics")
    root.remove_on_exit()
    return root


def temp_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a unique temporary path on shared storage that is cleaned up when the application exits."""
    return ManagedFolder(_temp_root(spark, shared_folder(spark)), purpose)


def write_parquet(rows: DataFrame, folder: SharedPath, *partition_by: str) -> None:
    """Write Parquet to a new folder with microsecond timestamps, as the default INT96 lacks data-skipping stats."""
    rows.sparkSession.conf.set(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    rows.write.parquet(str(folder), partitionBy=list(partition_by) or None)


def _write_and_read(
    rows: DataFrame, folder: SharedPath, spark: SparkSession
) -> DataFrame:
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(str(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage to truncate lineage. The result survives executor loss."""
    return _write_and_read(
        rows, temp_folder(rows.sparkSession, "rows"), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the temporary files when the context exits.

    A micro-batch is bound to its stream's private session; pass ``spark`` to read it back in another session.
    """
    folder = temp_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder, spark or rows.sparkSession)
    finally:
        folder.remove()


@contextmanager
def numbered(
    rows: DataFrame, spark: SparkSession | None = None, **counted: str
) -> Iterator[tuple]:
    """Like ``materialized``, but add zero-based row numbers.

    Yields the DataFrame followed by the exclusive upper bound of each row number column.

    ``counted`` maps each new column name to a SQL predicate selecting the rows to number; other rows get
    null. By default, all rows are numbered in ``row_no``.
    """
    counted, observation = counted or {ROW_NUMBER: "true"}, Observation()
    row_index = f"monotonically_increasing_id() % {1 << _ROW_BITS}"
    df = rows.withColumns(
        {
            name: expr(f"if({predicate}, {row_index}, NULL)")
            for name, predicate in counted.items()
        }
    )
    size_exprs = [expr(f"nvl(max({name}) + 1, 0) AS {name}") for name in counted]
    df = df.withColumn("task", spark_partition_id()).observe(
        observation, expr("nvl(max(task), 0) AS task"), *size_exprs
    )
    with materialized(df, spark) as staged:
        partition_stats = (
            staged.groupBy("task").agg(*size_exprs).collect()
            if observation.get["task"]
            else [observation.get]
        )
        totals = []
        for name in counted:
            sizes = {stats["task"]: stats[name] for stats in partition_stats}
            *offsets, total = accumulate(
                (sizes.get(n, 0) for n in range(max(sizes) + 1)), initial=0
            )
            staged = staged.withColumn(
                name,
                expr(f"array({', '.join(f'{n}L' for n in offsets)})[task] + {name}"),
            )
            totals.append(total)
        yield staged.drop("task"), *totals


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before returning or raising."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session. Streaming queries started inside the context retain them."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_parallelism(rows: DataFrame, busy_share: float = 0.75) -> DataFrame:
    """Repartition across all cores before expensive per-row work if core utilization would be below ``busy_share``.

    Never reduces the partition count or shuffles input that already has at least one partition per core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if rows.rdd.getNumPartitions() < min(busy_share, 1) * cores
        else rows
    )


def ensure_image_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition if any core would be idle, since decoding images costs far more than shuffling them."""
    return ensure_parallelism(rows, busy_share=1)


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes, which limits reprocessing after a failure."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def distribute_archive(
    spark: SparkSession, name: str, members: Mapping[str, bytes]
) -> str:
    """Write a zip archive to a location accessible to executors and return its URI.

    Each new streaming query fetches the archive again. In local mode it is stored under the SparkFiles
    root directory, so the shared folder can safely be cleared between jobs.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, data in members.items():
            archive.writestr(member, data)
    if is_local(spark):
        folder = ManagedFolder(
            SharedPath(spark, f"file:{SparkFiles.getRootDirectory()}"), "code"
        )
    else:
        folder = temp_folder(spark, "code")
    (folder / name).write_bytes(buffer.getvalue())
    return (folder / name).uri()


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@once_per_application
def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers on machines where it is not installed."""
    modules = dict(_iter_module_sources(resources.files(__package__), __package__))
    spark.sparkContext.addPyFile(
        distribute_archive(spark, "framelytics-workers.zip", modules)
    )
