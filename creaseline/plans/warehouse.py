"""Initial and incremental builds of the twelve warehouse models in a target directory."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.dates import date_of_key
from creaseline.functions.expressions import string_literal, named_exprs
from creaseline.models.dimensions import (
    Dimensions,
    dim_dates,
    dim_events,
    dim_officials,
    dim_players,
    dim_teams,
    dim_venues,
)
from creaseline.models.facts import fct_deliveries
from creaseline.models.mart import player_match_performance
from creaseline.models.matches import dim_matches, extract_match_headers
from creaseline.models.scorecards import (
    batting_scorecard,
    bowling_scorecard,
    select_scorecard_lookups,
)
from creaseline.models.staging import STAGED_BALL_KEY, stage_deliveries
from creaseline.operators.joins import hint_each_by_size, can_broadcast_each
from creaseline.operators.reshape import union_all
from creaseline.plans.publishing import publish_model, build_view_queries
from creaseline.session import run_concurrently
from creaseline.sources import upkeep
from creaseline.sources.files import FileSystem
from creaseline.sources.layouts import MATCH_MONTH_LAYOUT, PartitionLayout
from creaseline.sources.readers import Source, read_source, build_source_query
from creaseline.sources.scratch import materialize, scratch_scope
from creaseline.sources.sinks import (
    append_new_keys,
    publish_view,
    filter_new_rows,
    write_table,
)
from creaseline.sources.table import Table

VIEW = "view"
TABLE = "table"
INCREMENTAL = "incremental"

# Materialization of each model, listed in dependency order.
MATERIALIZATIONS = {
    "stage_deliveries": VIEW,
    "dim_events": INCREMENTAL,
    "dim_teams": TABLE,
    "dim_venues": TABLE,
    "dim_players": TABLE,
    "dim_officials": TABLE,
    "dim_matches": TABLE,
    "dim_dates": VIEW,
    "fct_deliveries": INCREMENTAL,
    "batting_scorecard": VIEW,
    "bowling_scorecard": VIEW,
    "player_match_performance": TABLE,
}
STORED_MODELS = [
    model
    for model, materialization in MATERIALIZATIONS.items()
    if materialization != VIEW
]


class Warehouse:
    """The models stored under a target directory. ``fact_layout`` applies only to a new fact table.

    Each run publishes every table atomically and relies only on persisted state. Retrying after a
    failure at any point produces the same result as an uninterrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        fact_layout: PartitionLayout = MATCH_MONTH_LAYOUT,
    ):
        self.spark = spark
        self.target = target
        self._fact_layout = fact_layout

    def build(
        self, source: Source, full_refresh: bool = False, database: str | None = None
    ) -> dict[str, DataFrame]:
        """Build all models from the cumulative source and return the published DataFrames by model name.

        Events and deliveries are append-only: only new keys are inserted, unless ``full_refresh``
        overwrites them. All other tables are always overwritten, so a match deleted from the source
        is dropped from the scorecards and the mart.

        If ``database`` is given, all twelve models are published to it. The name is persisted so that
        later runs also update that database.
        """
        staged = publish_view(
            stage_deliveries(read_source(self.spark, source)), "stage_deliveries"
        )
        if database:
            self._remember(database)
        with scratch_scope(self.spark):
            (matches, *lookups), players, _ = run_concurrently(
                self.spark,
                lambda: self._build_match_dimensions(staged, full_refresh),
                lambda: self._replace("dim_players", dim_players(staged)),
                lambda: self._replace("dim_officials", dim_officials(staged)),
            )
            dimensions = Dimensions(*lookups, players)
            fact = self.load_fact(staged, dimensions, full_refresh)
            models = {
                "stage_deliveries": staged,
                "fct_deliveries": fact,
                **_publish_views(fact, matches, players),
            }
            scorecards = models["batting_scorecard"], models["bowling_scorecard"]
            self._replace(
                "player_match_performance",
                player_match_performance(*scorecards, matches, dimensions),
            )
        self._update_catalog(source)
        return {
            model: models[model] if model in models else self.read(model)
            for model in MATERIALIZATIONS
        }

    def load_events(self, staged: DataFrame, full_refresh: bool = False) -> DataFrame:
        """Append new competition editions, or overwrite on ``full_refresh``, and return the event dimension."""
        if full_refresh:
            return self._replace("dim_events", dim_events(staged))
        return append_new_keys(
            dim_events(staged), self.table("dim_events"), ["event_id"]
        )

    def load_fact(
        self, staged: DataFrame, dimensions: Dimensions, full_refresh: bool = False
    ) -> DataFrame:
        """Append new and late-arriving deliveries, or overwrite on ``full_refresh``, and return the fact table.

        Existing deliveries are filtered out first, so dimension keys are looked up only for new rows.
        """
        fact = self.table("fct_deliveries")
        deliveries = (
            staged if full_refresh else filter_new_rows(staged, fact, STAGED_BALL_KEY)
        )
        write = fact.replace if full_refresh else fact.append
        write(fct_deliveries(deliveries, dimensions), sized_by=deliveries)
        return fact.read()

    def compact(self, target_bytes: int = upkeep.TARGET_BYTES) -> list[str]:
        """Compact the fact table's small files and delete superseded files written by this process.

        Returns the superseded paths from earlier processes, which are left for the storage retention job.
        """
        fact = self.table("fct_deliveries")
        upkeep.compact(fact, target_bytes)
        for database in self._databases():
            publish_model(self.spark, database, "fct_deliveries", fact.query())
        fact.free_unused()
        return fact.unused_paths()

    def open(self) -> dict[str, DataFrame]:
        """Register the models as views and return them by name. Staging is excluded because it needs the source."""
        stored = {
            model: publish_view(self.read(model), model) for model in STORED_MODELS
        }
        return stored | _publish_views(
            stored["fct_deliveries"], stored["dim_matches"], stored["dim_players"]
        )

    def read(self, model: str) -> DataFrame:
        """Read a stored model."""
        return self.table(model).read()

    def table(self, model: str) -> Table:
        """Return the table backing a stored model."""
        return Table(
            self.spark,
            f"{self.target}/{model}",
            self._fact_layout if model == "fct_deliveries" else None,
        )

    def _replace(self, model: str, df: DataFrame) -> DataFrame:
        return write_table(df, self.table(model))

    def _build_match_dimensions(
        self, staged: DataFrame, full_refresh: bool
    ) -> list[DataFrame]:
        """Write and return the match, event, venue and team dimensions, scanning staging once."""
        headers = materialize(extract_match_headers(staged))
        lookups = run_concurrently(
            self.spark,
            lambda: self.load_events(headers, full_refresh),
            lambda: self._replace("dim_venues", dim_venues(headers)),
            lambda: self._replace("dim_teams", dim_teams(headers)),
        )
        return [self._replace("dim_matches", dim_matches(headers, *lookups)), *lookups]

    def _remember(self, database: str) -> None:
        if not re.fullmatch(r"\w+(\.\w+)?", database):
            raise ValueError(f"Not a plain database name: {database!r}")
        if database not in self._databases():
            FileSystem(self.spark, self.target).write_bytes(
                f"databases/{database}", b""
            )

    def _databases(self) -> list[str]:
        return FileSystem(self.spark, self.target).names_in("databases")

    def _update_catalog(self, source: Source) -> None:
        if not (databases := self._databases()):
            return
        table_queries = {model: self.table(model).query() for model in STORED_MODELS}
        source_query = build_source_query(self.spark, source) or self._snapshot(source)
        broadcast_flags = can_broadcast_each(
            *select_scorecard_lookups(
                self.read("dim_matches"), self.read("dim_players")
            )
        )
        for database in databases:
            for model, query in (
                table_queries
                | build_view_queries(database, source_query, *broadcast_flags)
            ).items():
                publish_model(self.spark, database, model, query)

    def _snapshot(self, source: Source) -> str:
        """Snapshot a session-scoped source so that the staging view still works after the session ends."""
        snapshot = self.table("source_snapshot")
        snapshot.replace(read_source(self.spark, source))
        return snapshot.query()


def _publish_views(
    fact: DataFrame, matches: DataFrame, players: DataFrame
) -> dict[str, DataFrame]:
    """Register the date dimension and scorecards as session views over the current table versions."""
    match_dates, player_names = hint_each_by_size(
        *select_scorecard_lookups(matches, players)
    )
    views = {
        "dim_dates": dim_dates(matches, date_of_key("match_date_key")),
        "batting_scorecard": batting_scorecard(fact, match_dates, player_names),
        "bowling_scorecard": bowling_scorecard(fact, match_dates, player_names),
    }
    return {model: publish_view(df, model) for model, df in views.items()}


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its materialization, row count and column count."""
    return union_all(
        df.agg(
            *named_exprs(
                model=string_literal(model),
                materialization=string_literal(MATERIALIZATIONS[model]),
                row_count="count(*)",
                column_count=str(len(df.columns)),
            )
        )
        for model, df in models.items()
    )
