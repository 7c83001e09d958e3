"""Entry points that run the analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.analytics import (
    calendar,
    cards,
    careers,
    competitions,
    feats,
    innings,
    teams,
    venues,
)
from creaseline.models.facts import fact_without_players
from creaseline.models.scorecards import (
    compute_batting_metrics,
    compute_bowling_metrics,
)
from creaseline.models.star import build_match_level_tables, read_staged, read_star
from creaseline.sources.readers import read_deliveries
from creaseline.sources.scratch import new_scratch_path
from creaseline.sources.sinks import write_table
from creaseline.sources.table import Table


def career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career batting statistics for each player."""
    star = read_star(spark, data_dir)
    return careers.career_batting(
        compute_batting_metrics(star.fact, star.matches), star.dimensions.players
    )


def career_bowling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career bowling statistics for each player."""
    star = read_star(spark, data_dir)
    return careers.career_bowling(
        compute_bowling_metrics(star.fact, star.matches), star.dimensions.players
    )


def batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's career totals and recent form before each match."""
    star = read_star(spark, data_dir)
    return careers.batting_form(compute_batting_metrics(star.fact, star.matches))


def player_opponent_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's statistics against each opponent."""
    star = read_star(spark, data_dir)
    return careers.player_opponent_splits(*star.scorecards, star.matches)


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics against each bowler."""
    return careers.batter_bowler_matchups(read_star(spark, data_dir).fact)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by runs, sixes and wickets in each competition edition."""
    star = read_star(spark, data_dir)
    return careers.season_leaders(star.fact, star.dimensions.events)


def official_batting_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting card for each innings under official scoring rules."""
    return cards.official_batting_card(read_deliveries(spark, data_dir))


def official_bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures for each innings under official scoring rules."""
    return cards.official_bowling_figures(read_deliveries(spark, data_dir))


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fielder's dismissal counts per season."""
    return cards.fielding_records(read_deliveries(spark, data_dir))


def fastest_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fifties and hundreds, ranked by balls taken."""
    return feats.fastest_milestones(read_deliveries(spark, data_dir))


def wicket_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hat-tricks and other streaks of consecutive wickets."""
    return feats.wicket_streaks(read_deliveries(spark, data_dir))


def substitute_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each substitute's contribution after entering the match."""
    return feats.substitute_impact(read_deliveries(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each innings."""
    return innings.innings_totals(read_deliveries(spark, data_dir))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the over-by-over progression of each innings."""
    return innings.over_progression(read_deliveries(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all batting partnerships."""
    return innings.partnerships(read_deliveries(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league standings for each season."""
    return teams.team_standings(read_deliveries(spark, data_dir))


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results against each opponent."""
    return teams.team_head_to_head(read_deliveries(spark, data_dir))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current winning streaks."""
    return teams.team_win_streaks(read_deliveries(spark, data_dir))


def team_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's decision review outcomes per season."""
    return teams.team_review_records(read_deliveries(spark, data_dir))


def venue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match statistics for each venue and format."""
    return venues.venue_profile(read_deliveries(spark, data_dir))


def venue_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each individual score relative to its venue's baseline."""
    return venues.venue_adjusted_scores(read_deliveries(spark, data_dir))


def phase_scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring by innings phase, with subtotals."""
    return competitions.phase_scoring_rollup(read_deliveries(spark, data_dir))


def official_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment and review counts for each official."""
    return competitions.official_records(read_deliveries(spark, data_dir))


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match activity for each calendar day."""
    staged = read_staged(spark, data_dir)
    _, event_dim, venue_dim, team_dim = build_match_level_tables(staged)
    return calendar.calendar_activity(
        fact_without_players(staged, event_dim, venue_dim, team_dim)
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per competition season and merge them to estimate distinct players at each rollup level."""
    sketches = competitions.participation_sketches(read_deliveries(spark, data_dir))
    return competitions.approx_distinct_players(
        write_table(sketches, Table(spark, new_scratch_path(spark, "sketches")))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of scores and strike rates per format and gender."""
    return competitions.approx_score_quantiles(read_deliveries(spark, data_dir))
