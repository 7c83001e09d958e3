"""Streaming ingestion of source rows into the fact table and the player dimension."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.expressions import named_exprs
from creaseline.models.dimensions import (
    PLAYER_COLUMNS,
    PLAYER_SOURCE_COLUMNS,
    Dimensions,
    union_player_sources,
)
from creaseline.models.facts import fct_deliveries
from creaseline.models.staging import STAGED_BALL_KEY, stage_deliveries
from creaseline.operators.joins import (
    exclude_existing_keys,
    join_selective,
    bitmap_filter,
)
from creaseline.sources.layouts import MATCH_BLOCK_LAYOUT, by_hash
from creaseline.sources.patches import PatchedTable
from creaseline.sources.schemas import ROSTER_COLUMNS
from creaseline.sources.scratch import materialize
from creaseline.sources.table import BATCH, STREAM, Table
from creaseline.sources.upkeep import compact_recent_writes
from creaseline.streaming.job import StreamJob, cached


class FactAppender(StreamJob):
    """Appends incoming deliveries to an existing fact table, looking up keys in static dimensions.

    Skips balls already written by a batch load and exact duplicates of rows already appended by
    the stream. All distinct versions of a new ball are retained.
    """

    def __init__(
        self, spark: SparkSession, target: str, fact: Table, dimensions: Dimensions
    ):
        super().__init__(spark, target)
        self.output = fact
        self._dimensions = dimensions

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_deliveries(stream_df).drop(*ROSTER_COLUMNS)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(fct_deliveries(batch_df, self._dimensions))
        batch_loaded_df, streamed_df = self._stored_around(incoming_df)
        self.output.append(
            exclude_existing_keys(
                incoming_df, batch_loaded_df, STAGED_BALL_KEY
            ).subtract(streamed_df),
            STREAM,
        )
        compact_recent_writes(self.output, STREAM)

    def result(self) -> DataFrame:
        """Return the rows appended by the stream."""
        return self.output.read(origin=STREAM)

    def _stored_around(self, incoming_df: DataFrame) -> list[DataFrame]:
        """Return the existing batch-loaded and streamed rows for the matches in ``incoming_df``.

        Partitions are pruned only under the match block layout. Otherwise a ball could be in any partition.
        """
        layout = self.output.commit.layout
        partitions = (
            self.output.partitions_of(incoming_df)
            if layout and layout.column == MATCH_BLOCK_LAYOUT.column
            else None
        )
        return [
            bitmap_filter(
                self.output.read(partitions, origin), incoming_df.select("match_id")
            )
            for origin in (BATCH, STREAM)
        ]


class PlayerDimensionUpdater(StreamJob):
    """Upserts into the player dimension, tracking the first and last match date on which each record was seen."""

    def __init__(self, spark: SparkSession, target: str, num_partitions: int = 8):
        super().__init__(spark, target)
        self.output = PatchedTable(
            self._table("dim_players", by_hash("player_id", num_partitions)),
            PLAYER_COLUMNS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stage_deliveries(stream_df).selectExpr(
            "match_date", *PLAYER_SOURCE_COLUMNS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        players_df = union_player_sources(batch_df, keep=["match_date"])
        player_dates_df = players_df.select(
            *PLAYER_COLUMNS,
            *named_exprs(first_seen="match_date", last_seen="match_date")
        )
        if not self.output.exists():
            self.output.replace(_aggregate_seen_dates(player_dates_df))
            return
        with cached(_aggregate_seen_dates(player_dates_df)) as incoming_df:
            pruned_df = self.output.read(self.output.table.partitions_of(incoming_df))
            existing_df = join_selective(
                pruned_df,
                incoming_df.select(*PLAYER_COLUMNS),
                PLAYER_COLUMNS,
                "left_semi",
            )
            upserts_df = materialize(
                _aggregate_seen_dates(existing_df.unionByName(incoming_df)).subtract(
                    existing_df
                )
            )
        self.output.replace_groups(upserts_df, upserts_df)


def _aggregate_seen_dates(player_dates_df: DataFrame) -> DataFrame:
    return player_dates_df.groupBy(*PLAYER_COLUMNS).agg(
        *named_exprs(first_seen="min(first_seen)", last_seen="max(last_seen)")
    )
