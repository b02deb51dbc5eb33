"""Deduplicate resent frames before inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from framelytics.operators.messages import parse_frame_messages
from framelytics.runtime import run_concurrently, materialized, session_settings
from framelytics.sources.tables import MicroBatch, Table
from framelytics.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

# Frame ids are never evicted from state, so the state store must be able to exceed executor memory.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_unique_frames(
    records: DataFrame,
    unique: Table,
    unidentified: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the first message per frame id to ``unique``, and messages without an id to ``unidentified``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle every image by
    frame id. Instead, only message positions (arrival time, partition, offset) are aggregated: the
    state holds each id's first position, and only the message at that position is kept. Batch order
    takes precedence over arrival time, so each id is emitted once even if partitions are read out of
    order. ``state_partitions`` defaults to one per core.
    """
    position_columns = ["appended_at", "msg_partition", "msg_offset"]
    messages = parse_frame_messages(records).select(
        *records.columns, col("sent_frame_id").alias("frame_id"), "stream_name"
    )
    first_positions = (
        messages.filter(col("frame_id").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy("frame_id")
        .agg(F.min(struct("batch_time", *position_columns)).alias("first"))
        .select("first")
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with materialized(batch_df, unique.spark) as materialized_df:
            new_messages = materialized_df.filter("first IS NULL")
            batch_first_positions = materialized_df.filter("first IS NOT NULL").select(
                "first.*"
            )
            run_concurrently(
                unique.spark,
                lambda: unique.append(
                    new_messages.join(
                        batch_first_positions, position_columns, "left_semi"
                    ),
                    batch=batch,
                ),
                lambda: unidentified.append(
                    new_messages.filter("frame_id IS NULL"), batch=batch
                ),
            )

    combined = messages.unionByName(first_positions, allowMissingColumns=True)
    n_partitions = (
        state_partitions or records.sparkSession.sparkContext.defaultParallelism
    )
    with session_settings(records.sparkSession, _ROCKSDB_STATE_CONF):
        return start_foreach_batch(
            combined, process_batch, checkpoint, trigger, n_partitions
        )
