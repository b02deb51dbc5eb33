"""Per-document token counts for flat, unindexed token files.

Each file contains only token ids, with a separator after each document. Files are read in blocks, and
the number of tasks scales with their size. Each block reports its separator positions, and a prefix scan
over small per-block summaries gives the number of preceding documents and where the last one ended.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from framelytics.llm.arrays import list_column
from framelytics.llm.files import open_file
from framelytics.runtime import materialize, ship_library

BLOCK_TOKENS = 1 << 22

_BYTES_PER_TASK = 256 << 20
_SCAN_SCHEMA = "path string, file_tokens bigint, first bigint, ends array<bigint>"


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return the ``path`` and ``length`` in bytes of each matching file, without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(directory, pathGlobFilter=pattern)
        .select("path", "length")
    )


def _scan_blocks(
    files: DataFrame, separator: int, id_type: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block, with its starting token offset (``first``) and document end offsets (``ends``)."""
    spark = files.sparkSession
    ship_library(spark)
    total_bytes, truncated_path = files.selectExpr(
        "sum(length)", f"min(if(length % {id_type.itemsize} > 0, path, NULL))"
    ).first()
    if truncated_path:
        raise ValueError(
            f"{truncated_path} does not hold a whole number of {id_type.itemsize}-byte ids"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                n_tokens = min(block_tokens, block["file_tokens"] - block["first"])
                with open_file(block["path"]) as file:
                    data = file.read_at(
                        n_tokens * id_type.itemsize, block["first"] * id_type.itemsize
                    )
                ends = (
                    np.flatnonzero(np.frombuffer(data, id_type, n_tokens) == separator)
                    + block["first"]
                    + 1
                )
                yield batch.slice(i, 1).append_column(
                    "ends", list_column(ends, np.array([0, ends.size]))
                )

    file_sizes = files.selectExpr(
        "path", f"length div {id_type.itemsize} AS file_tokens"
    )
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS first"
    )
    n_partitions = max(
        math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    return blocks.repartition(n_partitions).mapInArrow(scan_partition, _SCAN_SCHEMA)


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's file ``path``, ``doc_index`` and ``start`` in that file, ``n_tokens`` and ``terminated``.

    ``files`` must have ``path`` and ``length`` columns, and ``id_type`` is the NumPy dtype of the ids.
    ``n_tokens`` includes the separator, so it is 1 for an empty document. Ids after a file's last
    separator form a document that is not ``terminated``. A document may span any number of blocks,
    but not multiple files. Empty files and rows with a null path or length are skipped, and duplicate
    file entries are read once.
    """
    files = (
        files.select("path", "length")
        .filter("path IS NOT NULL AND length > 0")
        .distinct()
    )
    scanned = _scan_blocks(files, separator, np.dtype(id_type), block_tokens)
    blocks = materialize(
        scanned.selectExpr("*", "size(ends) AS n_ends", "array_max(ends) AS last_end")
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "path",
        "first",
        zeroifnull(F.sum("n_ends").over(preceding_window)).alias("docs_before"),
        zeroifnull(F.max("last_end").over(preceding_window)).alias("open_since"),
    )
    has_unterminated_doc = (
        f"first + {block_tokens} >= file_tokens AND NOT last_end <=> file_tokens"
    )
    with_bounds = blocks.join(prefix_stats, ["path", "first"]).selectExpr(
        "*",
        f"concat(array(open_since), ends, if({has_unterminated_doc}, array(file_tokens), array())) AS bounds",
    )
    spans = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> struct(i, bounds[i] AS start, stop))"
    return with_bounds.selectExpr(
        "path", "docs_before", "n_ends", f"inline({spans}) AS (i, start, stop)"
    ).selectExpr(
        "path",
        "docs_before + i AS doc_index",
        "start",
        "stop - start AS n_tokens",
        "i < n_ends AS terminated",
    )
