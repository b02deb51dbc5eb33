"""Replay recorded rows through a streaming job to backtest it or rebuild its output table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit
from pyspark.sql.streaming import StreamingQuery

from framelytics.runtime import temp_folder, write_parquet
from framelytics.sources.topics import StartingOffset

NO_DELAY = "0 seconds"


class Recording:
    """Streaming source that replays a static DataFrame one partition at a time.

    ``part`` must be a non-null integer column; partitions are replayed in ascending order of its value.
    """

    def __init__(self, rows: DataFrame, part: Column, *columns: str):
        self._no_rows = rows.select(*(columns or rows.columns)).limit(0)
        temp_dir = temp_folder(rows.sparkSession, "recording")
        self._waiting = temp_dir / "waiting"
        self._played = temp_dir / "played"
        write_parquet(
            rows.select(*self._no_rows.columns, part.alias("part")),
            self._waiting,
            "part",
        )
        self._played.make_folder()
        partition_names = [
            name for name in self._waiting.child_names() if name.startswith("part=")
        ]
        self._parts = sorted(
            partition_names, key=lambda name: int(name.removeprefix("part="))
        )

    @classmethod
    def in_order(
        cls, rows: DataFrame, order_by: str, n_partitions: int, *columns: str
    ) -> Recording:
        """Partition ``rows`` into ``n_partitions`` equal-width ranges of a numeric or timestamp column."""
        order_key = col(order_by).cast("double")
        min_key, max_key = rows.agg(F.min(order_key), F.max(order_key)).first()
        if min_key == max_key:
            return cls(rows, lit(0), *columns)
        return cls(
            rows,
            least(
                floor((order_key - min_key) * n_partitions / (max_key - min_key)),
                lit(n_partitions - 1),
            ),
            *columns,
        )

    def add_idle_part(self) -> None:
        """Append an empty partition to the end of the replay."""
        write_parquet(self._no_rows, self._waiting / "idle")
        self._parts.append("idle")

    def stream(self) -> DataFrame:
        reader = self._no_rows.sparkSession.readStream.schema(self._no_rows.schema)
        return reader.parquet(str(self._played), recursiveFileLookup=True)

    def subscribe(self, starting_offset: StartingOffset, checkpoint: str) -> DataFrame:
        """Return the replay stream in place of a topic. The offset is ignored, as nothing is replayed yet."""
        return self.stream()

    def play_next(self) -> bool:
        """Atomically publish the next partition to the stream. Return False if none remain."""
        if not self._parts:
            return False
        partition_name = self._parts.pop(0)
        return (self._waiting / partition_name).rename_to(self._played / partition_name)


def replay(query: StreamingQuery, *sources: Recording) -> None:
    """Replay all sources in lockstep, waiting for ``query`` to process each round of partitions, then stop it."""
    try:
        while any([source.play_next() for source in sources]):
            query.processAllAvailable()
    finally:
        query.stop()
