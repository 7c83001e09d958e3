"""The star schema for one source as DataFrames, for analysis without a persisted warehouse."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from creaseline.models.dimensions import (
    Dimensions,
    dim_events,
    dim_players,
    dim_teams,
    dim_venues,
)
from creaseline.models.facts import fct_deliveries
from creaseline.models.mart import player_match_performance
from creaseline.models.matches import dim_matches, extract_match_headers
from creaseline.models.scorecards import build_scorecards
from creaseline.models.staging import stage_deliveries
from creaseline.session import run_concurrently
from creaseline.sources.extracts import read_updated_source
from creaseline.sources.readers import read_deliveries
from creaseline.sources.scratch import materialize


@dataclass(frozen=True)
class Star:
    """Star schema models derived from staged deliveries, match headers and dimensions.

    The fact table is not materialized, so each query reads only the source columns that it needs.
    """

    staged: DataFrame
    headers: DataFrame
    dimensions: Dimensions

    @classmethod
    def of(cls, raw: DataFrame) -> "Star":
        """Build the star schema from raw deliveries, eagerly materializing headers and dimensions for reuse."""
        staged = stage_deliveries(raw)
        (headers, events, venues, teams), players = run_concurrently(
            raw.sparkSession,
            lambda: build_match_level_tables(staged),
            lambda: materialize(dim_players(staged)),
        )
        return cls(staged, headers, Dimensions(events, venues, teams, players))

    @cached_property
    def matches(self) -> DataFrame:
        """The match dimension."""
        return dim_matches(
            self.headers,
            self.dimensions.events,
            self.dimensions.venues,
            self.dimensions.teams,
        )

    @cached_property
    def fact(self) -> DataFrame:
        """The delivery fact table."""
        return fct_deliveries(self.staged, self.dimensions)

    @cached_property
    def scorecards(self) -> tuple[DataFrame, DataFrame]:
        """The batting and bowling scorecards."""
        return build_scorecards(self.fact, self.matches, self.dimensions.players)

    @cached_property
    def mart(self) -> DataFrame:
        """The player-match performance mart."""
        return player_match_performance(*self.scorecards, self.matches, self.dimensions)


def build_match_level_tables(staged: DataFrame) -> list[DataFrame]:
    """Materialize the match headers and the event, venue and team dimensions derived from them."""
    headers = materialize(extract_match_headers(staged))
    write_tasks = (
        partial(materialize, builder(headers))
        for builder in (dim_events, dim_venues, dim_teams)
    )
    return [headers, *run_concurrently(staged.sparkSession, *write_tasks)]


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the deliveries in ``data_dir``."""
    return stage_deliveries(read_deliveries(spark, data_dir))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema from the deliveries in ``data_dir``."""
    return Star.of(read_deliveries(spark, data_dir))


def read_stars_before_and_after(spark: SparkSession, data_dir: str) -> list[Star]:
    """Build the star schemas for ``data_dir`` before and after applying its next extract."""
    return run_concurrently(
        spark,
        lambda: read_star(spark, data_dir),
        lambda: Star.of(read_updated_source(spark, data_dir)),
    )
