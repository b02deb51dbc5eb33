"""Shuffle many small entries between corpus chunks and an equal number of buckets, batched into array columns.

A Spark row has far more overhead than an array element, so a sender packs all its entries for one receiver
into a single message row. However, sender size is fixed while the number of receivers grows with the corpus,
so at a few terabytes each message would hold only one entry. A two-stage shuffle avoids this: in each stage,
a task's fan-out is only the square root of the number of receivers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from framelytics.llm.arrays import run_start_mask, list_column, run_offsets

# Maximum number of receivers for a single-stage shuffle. A default-size chunk has about 20 words per receiver.
FAN_OUT = 1 << 15


def _pack_messages(
    key_col: str, destinations: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.Table:
    """Group entries into list columns, with one row per destination."""
    order = np.argsort(destinations, kind="stable")
    offsets = run_offsets(run_start_mask(destinations[order]))
    lists = {
        column: list_column(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table(
        {key_col: destinations[order[offsets[:-1]]].astype(np.int64), **lists}
    )


def unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten the named columns. The first must be a list column; scalar columns are repeated for each entry."""
    sizes = pc.list_value_length(messages[names[0]]).to_numpy()
    return [
        (
            pc.list_flatten(column).to_numpy()
            if pa.types.is_list(column.type)
            else np.repeat(column.to_numpy(), sizes)
        )
        for column in messages.select(names).columns
    ]


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes entries from ``size`` senders to ``size`` receivers, both numbered from 0.

    ``sender`` and ``receiver`` are column names, and ``entries`` maps each field to its SQL type.
    With more than ``fan_out`` receivers, messages pass through an intermediate group keyed by a sender
    range (``depot``) and a receiver range (``district``). If entries are hash-partitioned, each
    intermediate group holds about as many entries as one sender.
    """

    sender: str
    receiver: str
    entries: Mapping[str, str]
    size: int
    fan_out: int = FAN_OUT

    @property
    def _direct(self) -> bool:
        return self.size <= self.fan_out

    @property
    def _district_size(self) -> int:
        return math.isqrt(self.size - 1) + 1

    @property
    def _lists(self) -> str:
        return ", ".join(
            f"{name} array<{sql_type}>" for name, sql_type in self.entries.items()
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the table returned by ``pack``."""
        routing_fields = (
            f"{self.receiver} bigint"
            if self._direct
            else "district bigint, house array<int>"
        )
        return f"{routing_fields}, {self._lists}, {self.sender} bigint"

    def pack(
        self, source: pa.Table, receivers: np.ndarray, **entries: np.ndarray
    ) -> pa.Table:
        """Pack one sender's entries into messages, reading the sender id from ``source``."""
        columns = {name: entries[name] for name in self.entries}
        if self._direct:
            messages = _pack_messages(self.receiver, receivers, columns)
        else:
            range_ids, local_ids = np.divmod(receivers, self._district_size)
            messages = _pack_messages(
                "district", range_ids, {"house": local_ids.astype(np.int32), **columns}
            )
        return messages.append_column(
            self.sender, pa.repeat(source[self.sender][0], messages.num_rows)
        )

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Return messages ready to group by ``receiver``. Use ``unpack_messages`` to get the entries and their senders."""
        if self._direct:
            return packed
        with_sender_range = packed.selectExpr(
            "*", f"{self.sender} div {self._district_size} AS depot"
        )
        schema = f"{self.receiver} bigint, {self._lists}, {self.sender} array<bigint>"
        return with_sender_range.groupBy("depot", "district").applyInArrow(
            lambda messages: self._repack(messages), schema
        )

    def _repack(self, messages: pa.Table) -> pa.Table:
        names = [*self.entries, self.sender]
        local_ids, range_ids, *columns = unpack_messages(
            messages, "house", "district", *names
        )
        return _pack_messages(
            self.receiver,
            range_ids * self._district_size + local_ids,
            dict(zip(names, columns)),
        )
