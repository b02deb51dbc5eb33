"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from framelytics.runtime import materialize, ship_library

EDGES_PER_TASK = 2_000_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]``. ``labels`` maps each index to the lowest index in its component."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        unmerged = left != right
        if not unmerged.any():
            return labels
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the connected components of the edges in one partition."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
        )
        labels = merge_labels(np.arange(nodes.size), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``: the lowest node connected to it.

    Each iteration labels equally sized edge partitions independently. A node labelled differently
    across partitions yields edges between those labels, which form the next iteration's smaller graph.
    Range partitioning on node hashes splits a high-degree node's edges and shortens any path by a
    third, so the number of iterations is logarithmic. ``edges`` is read more than once.
    """
    ship_library(edges.sparkSession)
    label_history = []
    while True:
        num_partitions = math.ceil(edges.count() / edges_per_task)
        hashes = [xxhash64(lit(len(label_history)), endpoint) for endpoint in "ab"]
        endpoints = edges.select("a", "b")
        range_keys = (least(*hashes), greatest(*hashes))
        partitioned = (
            endpoints.repartitionByRange(num_partitions, *range_keys)
            if num_partitions > 1
            else endpoints.repartition(1)
        )
        labels = materialize(
            partitioned.mapInArrow(_label_partition, "node bigint, component bigint")
        )
        if num_partitions <= 1:
            break
        min_labels = materialize(
            labels.groupBy("node").agg(F.min("component").alias("label"))
        )
        conflicts = labels.join(min_labels, "node").filter(
            col("component") != col("label")
        )
        edges = materialize(
            conflicts.select(
                col("label").alias("a"), col("component").alias("b")
            ).distinct()
        )
        label_history.append(min_labels)

    for min_labels in reversed(label_history):
        merged = min_labels.join(
            labels.withColumnRenamed("node", "label"), "label", "left"
        )
        labels = materialize(
            merged.select("node", coalesce("component", "label").alias("component"))
        )
    return labels
