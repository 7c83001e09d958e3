"""Entry points that build a single model from a data directory, using its warehouse materialization.

Tables are written to a new directory under ``spark.checkpoint.dir``; see ``plans.warehouse`` to choose the target.
"""

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import (
    bridges,
    dimensions,
    facts,
    matches,
    presentation,
    scorecards,
)
from creaseline.models.star import build_match_level_tables, read_staged, read_star
from creaseline.sources.readers import read_deliveries
from creaseline.sources.scratch import with_scratch_scope, new_scratch_path
from creaseline.sources.sinks import publish_view, write_table
from creaseline.sources.table import Table


def stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view."""
    return publish_view(read_staged(spark, data_dir), "stage_deliveries")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension as a view."""
    return publish_view(dimensions.dim_dates(read_staged(spark, data_dir)), "dim_dates")


def dim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event dimension table of competition editions."""
    return _write_model(
        dimensions.dim_events(read_staged(spark, data_dir)), "dim_events"
    )


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team dimension table."""
    return _write_model(dimensions.dim_teams(read_staged(spark, data_dir)), "dim_teams")


def dim_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the venue dimension table."""
    return _write_model(
        dimensions.dim_venues(read_staged(spark, data_dir)), "dim_venues"
    )


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table of player IDs and names."""
    return _write_model(
        dimensions.dim_players(read_staged(spark, data_dir)), "dim_players"
    )


def dim_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table of officials by role."""
    return _write_model(
        dimensions.dim_officials(read_staged(spark, data_dir)), "dim_officials"
    )


@with_scratch_scope
def dim_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the match dimension table."""
    return _write_model(
        matches.dim_matches(*build_match_level_tables(read_staged(spark, data_dir))),
        "dim_matches",
    )


@with_scratch_scope
def fct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery fact table, resolving each player name to a single ID."""
    return _write_model(read_star(spark, data_dir).fact, "fct_deliveries")


def fct_deliveries_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with one row per delivery and combination of candidate player IDs."""
    star = read_star(spark, data_dir)
    return facts.fct_deliveries(star.staged, star.dimensions, resolution="all")


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of batting metrics per batter and match."""
    star = read_star(spark, data_dir)
    scorecard = scorecards.batting_scorecard(
        star.fact, star.matches, star.dimensions.players
    )
    return publish_view(scorecard, "batting_scorecard")


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of bowling metrics per bowler and match."""
    star = read_star(spark, data_dir)
    scorecard = scorecards.bowling_scorecard(
        star.fact, star.matches, star.dimensions.players
    )
    return publish_view(scorecard, "bowling_scorecard")


@with_scratch_scope
def player_match_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the player-match performance mart."""
    return _write_model(read_star(spark, data_dir).mart, "player_match_performance")


def player_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID the fact table uses for each name, flagging names shared by multiple players."""
    return dimensions.player_name_resolution(
        dimensions.dim_players(read_staged(spark, data_dir))
    )


def sort_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reporting dimensions in display order and return their members with positions."""
    staged = read_staged(spark, data_dir)
    dimensions_by_name = {
        "dim_dates": dimensions.dim_dates(staged),
        "dim_teams": dimensions.dim_teams(staged),
        "dim_venues": dimensions.dim_venues(staged),
        "dim_players": dimensions.dim_players(staged),
        "dim_officials": dimensions.dim_officials(staged),
    }
    return presentation.publish_sorted(
        spark, dimensions_by_name, new_scratch_path(spark, "sorted")
    )


def unpivot_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between matches and their rostered players."""
    return bridges.unpivot_rosters(read_deliveries(spark, data_dir))


def match_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between matches and their days of play."""
    return bridges.match_days(read_deliveries(spark, data_dir))


@with_scratch_scope
def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table of each player's team membership."""
    return _write_model(
        bridges.player_team_history(read_deliveries(spark, data_dir)),
        "player_team_history",
    )


def _write_model(model: DataFrame, table_name: str) -> DataFrame:
    spark = model.sparkSession
    return write_table(model, Table(spark, new_scratch_path(spark, table_name)))
