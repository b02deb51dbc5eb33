"""Join published frames with model calls to find frames that missed the scoring deadline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from framelytics.functions.times import (
    DAY,
    to_micros,
    shift_timestamp,
    time_bucket,
    utc_date,
)
from framelytics.operators.messages import parse_frame_messages
from framelytics.runtime import run_concurrently, materialized
from framelytics.schemas import SCORED_FRAMES, UNSCORED_FRAMES
from framelytics.sources.tables import MicroBatch, Table
from framelytics.streaming.batches import DEFAULT_TRIGGER, start_foreach_batch

SCORING_DEADLINE = timedelta(minutes=10)


def get_successful_calls(calls: DataFrame) -> DataFrame:
    """Return the frame id and scoring time of each model call that produced a result."""
    return calls.filter("boxes IS NOT NULL").select(*SCORED_FRAMES.columns)


def find_unscored_messages(
    messages: DataFrame, calls: DataFrame, deadline: timedelta = SCORING_DEADLINE
) -> DataFrame:
    """Return messages whose frame was not scored between ``appended_at`` and ``appended_at + deadline``.

    Timestamps are bucketed into intervals of length ``deadline``. Only the last call in a message's
    bucket and the first call in the next need checking, so each message joins at most one row,
    regardless of how many times its frame was scored.
    """
    call_bucket = time_bucket("scored_at", deadline)
    call_bounds = (
        calls.select(
            "frame_id",
            "scored_at",
            explode(array(call_bucket - 1, call_bucket)).alias("slot"),
        )
        .groupBy("frame_id", "slot")
        .agg(
            F.max(when(col("slot") == call_bucket, unix_micros("scored_at"))).alias(
                "last_in_slot"
            ),
            F.min(when(col("slot") < call_bucket, unix_micros("scored_at"))).alias(
                "first_in_next"
            ),
        )
    )
    arrival_micros = unix_micros("appended_at")
    is_scored_in_time = (col("last_in_slot") >= arrival_micros) | (
        col("first_in_next") <= arrival_micros + to_micros(deadline)
    )
    bucketed_messages = messages.withColumn(
        "slot", time_bucket("appended_at", deadline)
    )
    # A struct join key forces a separate shuffle of the calls, which Spark needs to split a skewed frame id.
    join_key = struct("frame_id", "slot").alias("key")
    joined = bucketed_messages.select("*", join_key).join(
        call_bounds.select(join_key, "last_in_slot", "first_in_next"), "key", "left"
    )
    return joined.filter(~is_scored_in_time.eqNullSafe(True)).select(*messages.columns)


def start_unscored_frames(
    records: DataFrame,
    successes: DataFrame,
    unscored: Table,
    scored: Table,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    deadline: timedelta = SCORING_DEADLINE,
) -> StreamingQuery:
    """Track messages with no matching call in ``unscored``, including those still within the deadline.

    ``successes`` is a stream from ``get_successful_calls`` and is persisted to ``scored``. Both tables
    are partitioned by date and each batch reads only the dates within ``deadline`` of its rows, so
    either stream may lag the other by any amount.
    """
    if deadline > DAY:
        raise ValueError("the deadline can be one day at most")
    frames = parse_frame_messages(records).withColumn("frame_id", col("sent_frame_id"))
    events = frames.select(*UNSCORED_FRAMES.columns).unionByName(
        successes, allowMissingColumns=True
    )
    # The match window extends backward from a call and forward from a message.
    window_start = coalesce("appended_at", shift_timestamp("scored_at", -deadline))
    window_end = shift_timestamp(window_start, deadline)
    time_range_aggs = [
        collect_set(utc_date(window_start)),
        collect_set(utc_date(window_end)),
        F.min(unix_micros("appended_at")),
    ]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with materialized(batch_df, unscored.spark) as materialized_df:
            start_dates, end_dates, min_arrival_micros = materialized_df.agg(
                *time_range_aggs
            ).first()
            affected_dates = {*start_dates, *end_dates}
            new_messages = materialized_df.filter("scored_at IS NULL").select(
                *UNSCORED_FRAMES.columns
            )
            calls = new_calls = materialized_df.filter("scored_at IS NOT NULL").select(
                *SCORED_FRAMES.columns
            )
            if min_arrival_micros is not None:
                # Only new messages need the stored calls; pending ones were already checked against them.
                stored_calls = scored.read(affected_dates).filter(
                    col("scored_at") >= timestamp_micros(lit(min_arrival_micros))
                )
                calls = new_calls.union(stored_calls.select(*SCORED_FRAMES.columns))

            def update_unscored(pending_messages: DataFrame) -> DataFrame:
                return find_unscored_messages(
                    pending_messages.union(new_messages), calls, deadline
                )

            run_concurrently(
                unscored.spark,
                lambda: scored.append(new_calls, batch=batch),
                lambda: unscored.rewrite(update_unscored, affected_dates, batch=batch),
            )

    return start_foreach_batch(
        events.filter(col("frame_id").isNotNull()), process_batch, checkpoint, trigger
    )
