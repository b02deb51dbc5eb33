"""Read image and annotation folders as DataFrames of ``file_path``, ``modified_at`` and ``content``.

Reads are not recursive. Patterns are case-sensitive globs such as ``*.{jpg,png}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    posexplode,
    split,
    substring_index,
    timestamp_millis,
)

from framelytics.functions.java import java_functions
from framelytics.runtime import default_batch_bytes

IMAGE_SUFFIX = ".jpg"
IMAGE_PATTERN = f"*{IMAGE_SUFFIX}"
LABEL_SUFFIX = ".txt"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _select_file_columns(df: DataFrame) -> DataFrame:
    return df.select(
        substring_index("path", "/", -1).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def _read_skipped_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the matching files that Spark's reader skips. Their content is also read on the executors."""
    helper = java_functions(spark, "SkippedFiles")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    schema = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(
        "address string, file_path string, millis bigint"
    )
    listing_df = DataFrame(
        spark._jsparkSession.createDataFrame(
            helper.list(hadoop_conf, folder, pattern), schema
        ),
        spark,
    )
    content = Column(helper.read(hadoop_conf, col("address")._jc))
    repartitioned_df = listing_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.select(
        "file_path",
        timestamp_millis("millis").alias("modified_at"),
        content.alias("content"),
    )


def read_folder(
    spark: SparkSession, folder: str, pattern: str = IMAGE_PATTERN
) -> DataFrame:
    """All files whose name matches ``pattern``, also empty ones and those named like ``_DSC0001.jpg``."""
    files_df = _select_file_columns(
        spark.read.load(
            str(folder), "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=pattern
        )
    )
    return files_df.union(_read_skipped_files(spark, str(folder), pattern))


def watch_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = IMAGE_PATTERN,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream each matching file once, in micro-batches of bounded size.

    A copied file can keep an old modification time, so files are never skipped by age. The stream
    treats files whose names start with '.' or '_' as still being written and ignores them.
    """
    max_bytes = max_bytes_per_batch or default_batch_bytes(spark)
    options = {
        "pathGlobFilter": pattern,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": max_bytes,
    }
    return _select_file_columns(
        spark.readStream.load(str(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options)
    )


def read_label_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the annotation files in a folder, with their content as text."""
    return read_folder(spark, folder, f"*{LABEL_SUFFIX}").select(
        "file_path", col("content").cast("string")
    )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a model's ``cls`` and ``class_name`` from a text file with one name per line, in index order."""
    lines = split(btrim("value", lit("\r\n")), r"\r?\n")
    classes_df = spark.read.text(str(path), wholetext=True).select(
        posexplode(lines).alias("cls", "class_name")
    )
    return classes_df.withColumn("cls", col("cls").cast("bigint"))


def filter_image_files(files_df: DataFrame, pattern: str = IMAGE_PATTERN) -> DataFrame:
    """Keep top-level files matching ``pattern`` and rename ``file_path`` to ``filename``."""
    path = col("file_path")
    regex = files_df.sparkSession._jvm.org.apache.hadoop.fs.GlobPattern.compile(
        pattern
    ).pattern()
    matched_df = files_df.filter(
        path.rlike(rf"(?s)\A(?:{regex})\z") & ~path.contains("/")
    )
    return matched_df.withColumnRenamed("file_path", "filename")
