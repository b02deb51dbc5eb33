"""Hot key detection and salting for skewed data.

Adaptive query execution splits a skewed join only once a partition holds hundreds of megabytes. That
threshold is too high when rows are expensive to process, and it does not apply to other shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from framelytics.functions import Sql
from framelytics.runtime import run_concurrently

# Minimum and maximum size of Spark's frequent-items sketch.
_SKETCH_SIZES = (10_000, 1_000_000)
_MIN_ROWS_PER_SALT_BUCKET = 500
_SALT_BUCKETS_PER_TASK = 8


def hot_keys(rows: DataFrame, key: Sql) -> dict[int | str, int]:
    """Return the salt bucket count for each hot value of ``key``, using a single-pass frequent-items sketch.

    A value is hot if its rows exceed one bucket, so the total bucket count bounds the number of hot values.
    """
    n_buckets = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALT_BUCKETS_PER_TASK
    )
    sketch_size = min(max(8 * n_buckets, _SKETCH_SIZES[0]), _SKETCH_SIZES[1])
    total_rows, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k({key}, {min(n_buckets, sketch_size)}, {sketch_size})"
    ).first()
    rows_per_bucket = max(total_rows / n_buckets, _MIN_ROWS_PER_SALT_BUCKET)
    return {
        value: math.ceil(count / rows_per_bucket)
        for value, count in top_keys
        if count > rows_per_bucket
    }


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    bucket_counts: dict[int, int],
    key_hash: Sql,
    row_id: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``skewed_df``, replicate matching ``other_df`` rows, and return both plus the salt columns."""
    if not bucket_counts:
        return skewed_df, other_df, []
    salt_col = f"{row_id}_salt"
    hot_keys_df = broadcast(
        skewed_df.sparkSession.createDataFrame(
            pa.table(
                {"hot_key": list(bucket_counts), "cuts": [*bucket_counts.values()]}
            )
        )
    )

    def with_salt(rows: DataFrame, salt_expr: Sql) -> DataFrame:
        joined = rows.join(hot_keys_df, expr(f"{key_hash} = hot_key"), "left")
        return joined.selectExpr(
            "* EXCEPT (hot_key, cuts)", f"{salt_expr} AS {salt_col}"
        )

    hashed_salt = f"pmod(hash({row_id}), nvl(cuts, 1))"
    exploded_salts = "explode(sequence(0, nvl(cuts, 1) - 1))"
    return (
        with_salt(skewed_df, hashed_salt),
        with_salt(other_df, exploded_salts),
        [salt_col],
    )


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``right``, salting the hot keys of ``rows`` by a hash of ``row_id``."""
    key_hash = f"xxhash64({', '.join(key)})"
    rows, right, salt_cols = _salt_hot_keys(
        rows, right, hot_keys(rows, key_hash), key_hash, row_id
    )
    return rows.join(right, [*key, *salt_cols], how).drop(*salt_cols)


def doubly_salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames, salting the hot keys on both sides."""
    key_hash = f"xxhash64({', '.join(key)})"
    bucket_counts = run_concurrently(
        left.sparkSession,
        *(partial(hot_keys, side, key_hash) for side in (left, right)),
    )
    left, right, left_salt_cols = _salt_hot_keys(
        left, right, bucket_counts[0], key_hash, left_id
    )
    right, left, right_salt_cols = _salt_hot_keys(
        right, left, bucket_counts[1], key_hash, right_id
    )
    return left.join(right, [*key, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )
