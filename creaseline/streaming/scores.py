"""Live aggregates over the ball feed, where the latest message for a ball supersedes earlier ones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.cricket import IS_LEGAL_BALL, IS_WICKET
from creaseline.functions.dates import time_bucket_index, time_bucket_start
from creaseline.functions.expressions import named_exprs, total
from creaseline.functions.rates import batting_strike_rate
from creaseline.models.records import INNINGS_KEY
from creaseline.operators.joins import join_selective, join_broadcast_or_salted
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.layouts import MATCH_BLOCK_LAYOUT, PartitionLayout, by_time
from creaseline.sources.patches import PatchedTable
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize
from creaseline.streaming.job import GroupSummary, StreamJob, cached, log

PERIOD = timedelta(minutes=30)
PERIOD_STEP = timedelta(minutes=10)

_MESSAGE_ORDER_COLUMNS = ("received_at", "message_id")
_PERIOD_KEY = ("venue", "period_start")


def get_latest_message_per_ball(messages_df: DataFrame) -> DataFrame:
    """Return the most recently received message for each ball, breaking ties by highest ``message_id``."""
    payload_columns = [
        column
        for column in messages_df.columns
        if column not in (*BALL_KEY, *_MESSAGE_ORDER_COLUMNS)
    ]
    latest_expr = (
        f"max(struct({', '.join([*_MESSAGE_ORDER_COLUMNS, *payload_columns])}))"
    )
    return (
        messages_df.groupBy(*BALL_KEY)
        .agg(*named_exprs(message=latest_expr))
        .select(*BALL_KEY, "message.*")
    )


def _select_keyed_messages(feed_df: DataFrame, *payload_columns: str) -> DataFrame:
    return filter_not_null(feed_df, BALL_KEY).selectExpr(
        *BALL_KEY, *_MESSAGE_ORDER_COLUMNS, *payload_columns
    )


class _InningsAggregator(GroupSummary):
    """Base class for per-innings aggregates over the ``content`` columns of each ball's latest message."""

    group = INNINGS_KEY
    content: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        layout: PartitionLayout = MATCH_BLOCK_LAYOUT,
    ):
        super().__init__(spark, target, "summary", layout)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_keyed_messages(stream_df, *self.content)


class LiveScores(_InningsAggregator):
    """Maintains the score and latest ball of each innings."""

    content = ("runs_total", "wicket_kind", "extras_wides", "extras_noballs")

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        last_ball_expr = "max(struct(over_number, delivery_number))"
        return (
            get_latest_message_per_ball(messages_df)
            .groupBy(*INNINGS_KEY)
            .agg(
                *named_exprs(
                    runs=total("runs_total"),
                    wickets="count(wicket_kind)",
                    legal_balls=f"count_if({IS_LEGAL_BALL})",
                    last_over=f"{last_ball_expr}.over_number",
                    last_delivery=f"{last_ball_expr}.delivery_number",
                )
            )
        )


class LiveBatting(_InningsAggregator):
    """Maintains each batter's statistics. A batter's row is deleted if corrections leave them with no balls faced."""

    content = ("batter", "runs_batter", "wicket_kind", "wicket_player_out")

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        return (
            filter_not_null(get_latest_message_per_ball(messages_df), ["batter"])
            .groupBy(*INNINGS_KEY, "batter")
            .agg(
                *named_exprs(
                    total_runs=total("runs_batter"),
                    balls_faced="count(*)",
                    fours="count_if(runs_batter = 4)",
                    sixes="count_if(runs_batter = 6)",
                    is_out=f"int(count_if({IS_WICKET} AND wicket_player_out = batter) > 0)",
                )
            )
            .select(
                "*",
                *named_exprs(
                    strike_rate=batting_strike_rate("total_runs", "balls_faced"),
                    milestone="CASE WHEN total_runs >= 100 THEN 100 WHEN total_runs >= 50 THEN 50 END",
                ),
            )
        )


class VenueScoring(StreamJob):
    """Maintains balls, runs and wickets per venue in 30-minute windows that slide every 10 minutes.

    A window spans matches, so it is updated with deltas rather than recomputed: a ball's previous version is
    retracted and its new version added. ``venues_df`` provides one ``venue`` per ``match_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        venues_df: DataFrame,
        layout: PartitionLayout = MATCH_BLOCK_LAYOUT,
        partition_span: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, target)
        self.messages = self._table("messages", layout)
        self.output = PatchedTable(
            self._table("periods", by_time("period_start", partition_span)), _PERIOD_KEY
        )
        self._venues = venues_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_keyed_messages(
            stream_df, "bowled_at", "runs_total", "wicket_kind"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            join_broadcast_or_salted(
                get_latest_message_per_ball(batch_df), self._venues, ["match_id"]
            )
        )
        # Deltas depend on each ball's previous version, so apply them before logging the new messages.
        # Applying them is not idempotent, so record the batch ID to skip this step on replay.
        if not self.output.table.includes_batch(batch_id):
            with cached(self._adjustments(incoming_df)) as deltas_df:
                self.output.replace_groups(
                    self._adjusted(deltas_df), deltas_df, batch_id
                )
        log(self.messages, incoming_df, batch_id)

    def _adjustments(self, incoming_df: DataFrame) -> DataFrame:
        if not self.messages.exists():
            return _sum_by_period(_build_period_deltas(incoming_df, sign=1))
        pruned_df = self.messages.read(self.messages.partitions_of(incoming_df))
        previous_df = get_latest_message_per_ball(
            join_selective(
                pruned_df, incoming_df.select(*BALL_KEY), BALL_KEY, "left_semi"
            )
        )
        latest_df = get_latest_message_per_ball(previous_df.unionByName(incoming_df))
        deltas_df = _sum_by_period(
            _build_period_deltas(previous_df, sign=-1).unionByName(
                _build_period_deltas(latest_df, sign=1)
            )
        )
        return deltas_df.filter("balls != 0 OR runs != 0 OR wickets != 0")

    def _adjusted(self, deltas_df: DataFrame) -> DataFrame:
        if not self.output.exists():
            return deltas_df
        pruned_df = self.output.read(self.output.table.partitions_of(deltas_df))
        existing_df = join_selective(
            pruned_df, deltas_df.select(*_PERIOD_KEY), _PERIOD_KEY, "left_semi"
        )
        return _sum_by_period(existing_df.unionByName(deltas_df)).filter("balls != 0")


def _build_period_deltas(balls_df: DataFrame, sign: int) -> DataFrame:
    latest_bucket = time_bucket_index("bowled_at", PERIOD_STEP)
    period_starts = ", ".join(
        time_bucket_start(f"{latest_bucket} - {offset}", PERIOD_STEP)
        for offset in range(PERIOD // PERIOD_STEP)
    )
    return filter_not_null(balls_df, ["bowled_at"]).select(
        "venue",
        *named_exprs(
            period_start=f"explode(array({period_starts}))",
            balls=f"{sign}L",
            runs=f"{sign}L * coalesce(runs_total, 0)",
            wickets=f"{sign}L * int({IS_WICKET})",
        ),
    )


def _sum_by_period(df: DataFrame) -> DataFrame:
    return df.groupBy(*_PERIOD_KEY).agg(
        *named_exprs(balls="sum(balls)", runs="sum(runs)", wickets="sum(wickets)")
    )
