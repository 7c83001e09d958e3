"""Streaming jobs that monitor feed freshness and breaks in play."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.dates import (
    to_microseconds,
    time_bucket_index,
    time_bucket_start,
)
from creaseline.functions.expressions import named_exprs
from creaseline.session import run_concurrently
from creaseline.sources.layouts import MATCH_BLOCK_LAYOUT, PartitionLayout, by_time
from creaseline.streaming.job import GroupSummary, log

LATE_AFTER = timedelta(seconds=60)
QUARANTINE_AFTER = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=10)

_HOUR = timedelta(hours=1)
_DELAY_MICROS_EXPR = "(unix_micros(received_at) - unix_micros(bowled_at))"


class FeedFreshness(GroupSummary):
    """Maintains message counts, redelivery counts and latency metrics per UTC hour."""

    group = ("hour_start",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        partition_span: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, target, "hours", by_time("hour_start", partition_span))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start_expr = time_bucket_start(
            time_bucket_index("received_at", _HOUR), _HOUR
        )
        return stream_df.select(
            "message_id",
            *named_exprs(hour_start=hour_start_expr, delay=_DELAY_MICROS_EXPR),
        )

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        return _aggregate_hourly_metrics(
            messages_df.groupBy(*messages_df.columns).agg(
                *named_exprs(copies="count(*)")
            )
        )


def _aggregate_hourly_metrics(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy("hour_start").agg(
        *named_exprs(
            messages="count(*)",
            redeliveries="sum(copies - 1)",
            untimed="count_if(delay IS NULL)",
            late=f"count_if(delay > {to_microseconds(LATE_AFTER)})",
            max_delay_seconds=f"max(delay) / {to_microseconds(timedelta(seconds=1))}",
        )
    )


class PlaySessions(GroupSummary):
    """Maintains sessions of uninterrupted play per match. A late-arriving message can merge two sessions.

    Messages with a null match ID or timestamp, or over an hour late, are quarantined in the ``set_aside`` table.
    """

    group = ("match_id",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        layout: PartitionLayout = MATCH_BLOCK_LAYOUT,
    ):
        super().__init__(spark, target, "sessions", layout)
        self.set_aside = self._table("set_aside", layout)

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        return sessionize_messages(messages_df.distinct())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = f"coalesce(match_id IS NOT NULL AND {_DELAY_MICROS_EXPR} <= {to_microseconds(QUARANTINE_AFTER)}, false)"
        valid_df = batch_df.filter(is_valid).select(
            "message_id", "match_id", "bowled_at", "innings"
        )
        run_concurrently(
            self.spark,
            partial(super().absorb, valid_df, batch_id),
            partial(
                self._set_aside, batch_df.filter(f"NOT {is_valid}").distinct(), batch_id
            ),
        )

    def _set_aside(self, invalid_df: DataFrame, batch_id: int) -> None:
        if self.set_aside.exists():
            invalid_df = invalid_df.subtract(
                self.set_aside.read(self.set_aside.partitions_of(invalid_df))
            )
        log(self.set_aside, invalid_df, batch_id)


def sessionize_messages(messages_df: DataFrame) -> DataFrame:
    """Split each match's deduplicated messages into sessions at gaps between balls longer than ``SESSION_GAP``.

    Such a gap cannot occur within a time bucket of that length, so messages are pre-aggregated per bucket
    and only the buckets are sorted.
    """
    buckets_df = messages_df.groupBy(
        "match_id", *named_exprs(slot=time_bucket_index("bowled_at", SESSION_GAP))
    ).agg(
        *named_exprs(
            first="min(bowled_at)",
            last="max(bowled_at)",
            messages="count(*)",
            low="min(innings)",
            high="max(innings)",
        )
    )
    window_spec = "PARTITION BY match_id ORDER BY slot"
    return (
        buckets_df.select(
            "*",
            *named_exprs(
                pause=f"unix_micros(first) - unix_micros(lag(last) OVER ({window_spec}))"
            ),
        )
        .select(
            "*",
            *named_exprs(
                session=f"count_if(pause > {to_microseconds(SESSION_GAP)}) OVER ({window_spec})"
            ),
        )
        .groupBy("match_id", "session")
        .agg(
            *named_exprs(
                session_start="min(first)",
                session_end="max(last)",
                messages="sum(messages)",
                first_innings="min(low)",
                last_innings="max(high)",
            )
        )
        .drop("session")
    )
