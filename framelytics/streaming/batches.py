"""Start ``foreachBatch`` streaming queries with exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from framelytics.runtime import session_settings
from framelytics.sources.tables import MicroBatch

DEFAULT_TRIGGER = "10 seconds"
AVAILABLE_NOW = "available-now"


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each micro-batch.

    ``trigger`` is a processing-time interval, or ``AVAILABLE_NOW`` to process all available data and stop.

    Spark replays the last batch after a failure, so ``handler`` must pass its ``MicroBatch`` to every write.
    It includes the checkpointed query ID, so batch IDs from different streams do not collide.

    Streaming aggregations set ``state_partitions``, which cannot change after the first run.
    They use update mode, so each batch contains only the groups that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            MicroBatch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger_options)
        .option("checkpointLocation", checkpoint)
    )
    if state_partitions is None:
        return writer.start()
    with session_settings(
        stream_df.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return writer.outputMode("update").start()
