"""The frame topic, backed by Kafka or by a folder. Both use the ``schemas.RAW_FRAMES`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, spark_partition_id

from framelytics.runtime import ROW_NUMBER, default_batch_bytes
from framelytics.schemas import RAW_FRAMES
from framelytics.sources.paths import SharedPath
from framelytics.sources.tables import Table

DEFAULT_TOPIC = "raw-frames"
MAX_MESSAGE_BYTES = 10 * 1024 * 1024
BATCH_MESSAGES_PER_CORE = 500

StartingOffset = Literal["earliest", "latest"]


class MessageSource(Protocol):
    def subscribe(self, starting_offset: StartingOffset, checkpoint: str) -> DataFrame:
        """Stream the messages. ``starting_offset`` is ignored once ``checkpoint`` has a saved offset."""


class Topic(MessageSource, Protocol):
    def publish(self, messages_df: DataFrame, row_count: int | None = None) -> None:
        """Publish the ``payload`` of each row as a message without a key.

        If the rows come from ``runtime.numbered``, pass its count as ``row_count`` to avoid staging them again.
        """


class FolderTopic:
    """A topic backed by a table on shared storage, for replays and deployments without a broker."""

    def __init__(
        self,
        spark: SparkSession,
        folder: object,
        name: str = DEFAULT_TOPIC,
        partitions: int = 4,
        max_bytes_per_batch: int | None = None,
    ):
        self.name = name
        self.partitions = partitions
        self.max_bytes_per_batch = max_bytes_per_batch or default_batch_bytes(spark)
        self.messages = Table(spark, f"{folder}/{name}", RAW_FRAMES)

    def publish(self, messages_df: DataFrame, row_count: int | None = None) -> None:
        records_df = messages_df.select(
            "payload",
            *([] if row_count is None else [ROW_NUMBER]),
            (spark_partition_id() % self.partitions).alias("msg_partition"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("appended_at"),
        )
        if row_count is None:
            self.messages.append(records_df, assign_ids=True)
        else:
            self.messages.append(self.messages.with_new_ids(records_df, row_count))

    def subscribe(self, starting_offset: StartingOffset, checkpoint: str) -> DataFrame:
        if starting_offset not in ("earliest", "latest"):
            raise ValueError(
                f"a consumer starts at 'earliest' or 'latest', not {starting_offset!r}"
            )
        # Store the starting version as a folder name so that it cannot be partially written.
        marker_dir = SharedPath(self.messages.spark, checkpoint) / "first-position"
        marker_dir.make_folder()
        if not marker_dir.child_names():
            (
                marker_dir
                / str(self.messages.version() if starting_offset == "latest" else 0)
            ).make_folder()
        return self.messages.stream(
            int(marker_dir.child_names()[0]), self.max_bytes_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    ``options``, such as credentials, are passed to the connector unchanged. A backlog is read in batches
    of ``max_messages_per_batch``, which defaults to a fixed number per core.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    max_messages_per_batch: int | None = None

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
            **self.options,
        }

    def read_options(self, starting_offset: StartingOffset) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": starting_offset,
            # Split Kafka partitions across all cores at read time to avoid shuffling images.
            "minPartitions": str(2 * cores),
            "maxOffsetsPerTrigger": str(
                self.max_messages_per_batch or BATCH_MESSAGES_PER_CORE * cores
            ),
            **self.options,
        }

    def publish(self, messages_df: DataFrame, row_count: int | None = None) -> None:
        messages_df.select(col("payload").alias("value")).write.format("kafka").options(
            **self.write_options()
        ).save()

    def subscribe(self, starting_offset: StartingOffset, checkpoint: str) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(starting_offset))
            .load()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``RAW_FRAMES``."""
    return records_df.select(
        "offset", "partition", "topic", "timestamp", "key", "value"
    ).toDF(*RAW_FRAMES.columns)
