"""Incremental mart that handles corrections and withdrawals by recomputing only the affected matches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creaseline.models.dimensions import (
    PLAYER_COLUMNS,
    Dimensions,
    dim_events,
    dim_teams,
    dim_venues,
    player_name_resolution,
    union_player_sources,
)
from creaseline.models.lookups import event_lookup, team_role_lookup, venue_lookup
from creaseline.models.matches import extract_match_headers
from creaseline.models.staging import stage_deliveries
from creaseline.models.star import Star
from creaseline.operators.joins import join_selective, join_null_safe
from creaseline.operators.lookup import Lookup
from creaseline.operators.reshape import (
    find_changed_rows,
    distinct_rows,
    filter_not_null,
    union_all,
)
from creaseline.session import run_concurrently
from creaseline.sources.layouts import PartitionLayout, by_match_block
from creaseline.sources.patches import PatchedTable
from creaseline.sources.scratch import materialize, scratch_scope
from creaseline.sources.sinks import write_table
from creaseline.sources.table import Table

_LAYOUT = by_match_block(files=8)
_DIMENSIONS = ("events", "venues", "teams", "players")


def _extract_match_players(staged: DataFrame) -> DataFrame:
    return union_player_sources(staged, keep=("match_id",)).distinct()


# Per-match inputs to the dimensions, persisted so that unchanged matches are not reprocessed.
_SUMMARY_BUILDERS = {
    "headers": extract_match_headers,
    "match_players": _extract_match_players,
}


class IncrementalMart:
    """A mart stored under ``target`` together with the dimensions and per-match summaries it depends on.

    Dimensions are written last, so retrying a partially failed refresh detects the same changes.
    ``layout`` must depend only on ``match_id``.
    """

    def __init__(
        self, spark: SparkSession, target: str, layout: PartitionLayout = _LAYOUT
    ):
        def make_patched_table(name: str) -> PatchedTable:
            return PatchedTable(Table(spark, f"{target}/{name}", layout), ["match_id"])

        self.spark = spark
        self.mart = make_patched_table("player_match_performance")
        self._summaries = {name: make_patched_table(name) for name in _SUMMARY_BUILDERS}
        self._dimensions = {
            name: Table(spark, f"{target}/{name}") for name in _DIMENSIONS
        }

    def build(self, source: DataFrame) -> DataFrame:
        """Build and write the full mart."""
        staged = stage_deliveries(source)
        with scratch_scope(self.spark):
            headers, match_players = self._summarise(staged, PatchedTable.replace)
            dimensions = self._store(_build_dimensions(headers, match_players))
            self.mart.replace(Star(staged, headers, dimensions).mart)
        return self.mart.read()

    def refresh(self, source: DataFrame, changed_matches: DataFrame) -> DataFrame:
        """Rewrite only the affected matches, producing the same mart as a full build from ``source``.

        ``changed_matches`` must contain the ``match_id`` (including null) of every source row
        inserted, updated or deleted since the last successful build or refresh.
        """
        staged = stage_deliveries(source)
        old_dims = Dimensions(
            **{name: table.read() for name, table in self._dimensions.items()}
        )
        with scratch_scope(self.spark):
            changed = materialize(distinct_rows(changed_matches, ["match_id"]))
            replace_changed = partial(PatchedTable.replace_groups, groups=changed)
            headers, match_players = self._summarise(
                _filter_to_matches(staged, changed), replace_changed
            )
            new_dims = _build_dimensions(headers, match_players).map(
                lambda _, df: materialize(df)
            )
            affected = materialize(
                find_affected_matches(
                    changed, headers, match_players, old_dims, new_dims
                )
            )
            star = Star(
                _filter_to_matches(staged, affected),
                materialize(_filter_to_matches(headers, affected)),
                new_dims,
            )
            self.mart.replace_groups(star.mart, affected)
            self._store(new_dims)
        return self.mart.read()

    def _summarise(
        self, staged: DataFrame, write: Callable[[PatchedTable, DataFrame], None]
    ) -> list[DataFrame]:
        def build_summary(name: str) -> DataFrame:
            write(self._summaries[name], _SUMMARY_BUILDERS[name](staged))
            return self._summaries[name].read()

        return run_concurrently(
            self.spark, *(partial(build_summary, name) for name in _SUMMARY_BUILDERS)
        )

    def _store(self, dimensions: Dimensions) -> Dimensions:
        return dimensions.map(lambda name, df: write_table(df, self._dimensions[name]))


def _filter_to_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    return join_selective(df, matches, ["match_id"], "left_semi")


def _build_dimensions(headers: DataFrame, match_players: DataFrame) -> Dimensions:
    players = distinct_rows(match_players, PLAYER_COLUMNS)
    return Dimensions(
        dim_events(headers), dim_venues(headers), dim_teams(headers), players
    )


def find_affected_matches(
    changed: DataFrame,
    headers: DataFrame,
    match_players: DataFrame,
    old_dims: Dimensions,
    new_dims: Dimensions,
) -> DataFrame:
    """Return the changed matches plus any that reference a changed dimension member."""
    affected_dfs = [
        changed,
        _find_matches_with_changed_member(
            headers, event_lookup(old_dims.events), event_lookup(new_dims.events)
        ),
        _find_matches_with_changed_member(
            headers, venue_lookup(old_dims.venues), venue_lookup(new_dims.venues)
        ),
        _find_matches_with_changed_member(
            headers, team_role_lookup(old_dims.teams), team_role_lookup(new_dims.teams)
        ),
        _find_matches_with_changed_player(
            match_players, old_dims.players, new_dims.players
        ),
    ]
    return filter_not_null(union_all(affected_dfs), ["match_id"]).distinct()


def _find_matches_with_changed_member(
    headers: DataFrame, old: Lookup, new: Lookup
) -> DataFrame:
    lookup_keys = headers.selectExpr(
        "match_id", f"explode(array({', '.join(new.roles.values())})) AS key"
    )
    return join_null_safe(
        lookup_keys, find_changed_rows(old.members, new.members), ["key"], "left_semi"
    ).select("match_id")


def _find_matches_with_changed_player(
    match_players: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return matches where an on-field name resolves to a different id, or its id gained or lost a name variant."""
    old_ids, new_ids = (
        player_name_resolution(df).select("player_name", "player_id")
        for df in (old, new)
    )
    changed_players = new_ids.join(
        find_changed_rows(old, new), "player_id", "left_semi"
    )
    affected_names = (
        find_changed_rows(old_ids, new_ids)
        .unionByName(changed_players)
        .select("player_name")
    )
    return (
        match_players.filter("source = 'field'")
        .join(affected_names, "player_name", "left_semi")
        .select("match_id")
    )
