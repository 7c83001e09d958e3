"""Individual transformation steps over a data directory, for tracing the lineage of a published metric.

Each step runs the same code as the model it belongs to and returns only that step's columns.
"""

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions import dates
from creaseline.functions.cricket import IS_WICKET
from creaseline.functions.expressions import named_exprs
from creaseline.models import dimensions, lookups, mart, scorecards
from creaseline.models.facts import DELIVERY_KEY
from creaseline.models.matches import extract_match_headers
from creaseline.models.scorecards import (
    BATTING_GRAIN,
    BOWLING_GRAIN,
    compute_batting_metrics,
    compute_bowling_metrics,
)
from creaseline.models.staging import STAGED_BALL_KEY, COLUMN_RENAMES
from creaseline.models.star import read_staged, read_star
from creaseline.operators import reshape
from creaseline.operators.lookup import Lookup, attach_ids, join_roles
from creaseline.sources.readers import read_deliveries
from creaseline.sources.scratch import materialize

# Staging


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renamed columns for each staged row."""
    return read_staged(spark, data_dir).select(
        "match_id", "innings", *COLUMN_RENAMES.values()
    )


def default_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's three flags with defaults applied. Only ``is_super_over`` can still be null."""
    flags = ["is_powerplay", "is_review_umpires_call", "is_super_over"]
    return read_staged(spark, data_dir).select(*STAGED_BALL_KEY, *flags)


def safe_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date for each match."""
    raw_dates = reshape.distinct_rows(
        read_deliveries(spark, data_dir), ["match_id", "dates_1"]
    )
    return raw_dates.select("*", *named_exprs(match_date=dates.safe_date("dates_1")))


# Date dimension


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest match dates."""
    return reshape.date_bounds(read_staged(spark, data_dir), "match_date")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest to the latest match date."""
    return reshape.date_spine(read_staged(spark, data_dir), "match_date")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric date parts for each calendar day."""
    return _select_date_columns(spark, data_dir, *dates.date_parts("full_date"))


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and month names for each calendar day."""
    return _select_date_columns(spark, data_dir, "day_name", "month_name")


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key for each calendar day."""
    return _select_date_columns(spark, data_dir, "date_key")


def _select_date_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return dimensions.dim_dates(read_staged(spark, data_dir)).select(
        "full_date", *columns
    )


# Other dimensions


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balls with a non-null venue and city, which feed the venue dimension."""
    valid_rows = reshape.filter_not_null(
        read_staged(spark, data_dir), ["venue", "city"]
    )
    return valid_rows.select(*STAGED_BALL_KEY, "venue", "city")


def union_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of team names across the four team columns."""
    return dimensions.union_team_names(read_staged(spark, data_dir))


def union_player_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of player ID, name and source."""
    return dimensions.union_player_sources(read_staged(spark, data_dir)).distinct()


def unpivot_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's officials and their roles."""
    return dimensions.unpivot_officials(read_staged(spark, data_dir)).distinct()


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of each match header."""
    return extract_match_headers(read_staged(spark, data_dir))


def lookup_team_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the IDs of both teams, the toss winner and the match winner for each match version."""
    headers = materialize(extract_match_headers(read_staged(spark, data_dir)))
    lookup = lookups.team_role_lookup(dimensions.dim_teams(headers))
    return join_roles(headers, lookup).select("match_id", *lookup.roles)


# Fact table


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed surrogate key for each ball."""
    return read_staged(spark, data_dir).select(
        *STAGED_BALL_KEY, *named_exprs(delivery_key=DELIVERY_KEY)
    )


def wicket_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's wicket flag. Any non-null ``wicket_kind`` counts, even a retirement or an empty string."""
    return read_staged(spark, data_dir).select(
        *STAGED_BALL_KEY, "wicket_kind", *named_exprs(is_wicket=IS_WICKET)
    )


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ball's foreign key to the date dimension."""
    return read_staged(spark, data_dir).select(
        *STAGED_BALL_KEY, *named_exprs(match_date_key=lookups.MATCH_DATE_KEY)
    )


def lookup_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the event and venue IDs for each ball."""
    staged = read_staged(spark, data_dir)
    events = materialize(dimensions.dim_events(staged))
    venues = materialize(dimensions.dim_venues(staged))
    return _ids(staged, lookups.event_lookup(events), lookups.venue_lookup(venues))


def assign_innings_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the batting and bowling team IDs for each ball."""
    staged = read_staged(spark, data_dir)
    return _ids(
        staged, lookups.innings_team_lookup(materialize(dimensions.dim_teams(staged)))
    )


def lookup_player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the IDs for each ball's six player roles."""
    staged = read_staged(spark, data_dir)
    return _ids(
        staged, lookups.player_lookup(materialize(dimensions.dim_players(staged)))
    )


def _ids(staged: DataFrame, *id_lookups: Lookup) -> DataFrame:
    roles = [role for lookup in id_lookups for role in lookup.roles]
    return attach_ids(staged, id_lookups, locality="match_id").select(
        *STAGED_BALL_KEY, *roles
    )


# Scorecards


def join_match_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of deliveries per innings and date key, as counted by the scorecards."""
    star = read_star(spark, data_dir)
    totals = star.fact.groupBy("match_id", "innings").agg(
        *named_exprs(deliveries="count(*)")
    )
    return scorecards.join_match_context(
        totals, star.matches, ["innings"], ["deliveries"]
    )


def batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs scored and balls faced per batter and match."""
    return _select_batting_metrics(spark, data_dir, "total_runs", "balls_faced")


def batting_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fours and sixes per batter and match."""
    return _select_batting_metrics(spark, data_dir, "fours", "sixes")


def batter_dismissed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each batter was dismissed on a ball that they faced."""
    return _select_batting_metrics(spark, data_dir, "is_out")


def batting_strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strike rate and its input columns per batter and match."""
    return _select_batting_metrics(
        spark, data_dir, "total_runs", "balls_faced", "strike_rate"
    )


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each score is a hundred or a fifty."""
    return _select_batting_metrics(
        spark, data_dir, "total_runs", "scored_hundred", "scored_fifty"
    )


def bowling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balls bowled and runs conceded per bowler and match."""
    return _select_bowling_metrics(spark, data_dir, "balls_bowled", "runs_conceded")


def bowler_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wickets credited to each bowler per match."""
    return _select_bowling_metrics(spark, data_dir, "wickets_taken")


def bowling_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the balls that conceded zero, four or six runs per bowler and match."""
    return _select_bowling_metrics(
        spark, data_dir, "dot_balls", "fours_conceded", "sixes_conceded"
    )


def bowling_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs from wides and no-balls per bowler and match."""
    return _select_bowling_metrics(spark, data_dir, "wides", "noballs")


def overs_notation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balls bowled per bowler and match, as a count and in overs notation."""
    return _select_bowling_metrics(
        spark, data_dir, "balls_bowled", "overs_bowled_decimal"
    )


def economy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economy rate and its input columns per bowler and match."""
    return _select_bowling_metrics(
        spark, data_dir, "runs_conceded", "balls_bowled", "economy_rate"
    )


def bowling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling average and its input columns per bowler and match."""
    return _select_bowling_metrics(
        spark, data_dir, "runs_conceded", "wickets_taken", "bowling_average"
    )


def bowling_strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strike rate and its input columns per bowler and match."""
    return _select_bowling_metrics(
        spark, data_dir, "balls_bowled", "wickets_taken", "bowling_strike_rate"
    )


def _select_batting_metrics(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    star = read_star(spark, data_dir)
    return compute_batting_metrics(star.fact, star.matches).select(
        *BATTING_GRAIN, *measures
    )


def _select_bowling_metrics(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    star = read_star(spark, data_dir)
    return compute_bowling_metrics(star.fact, star.matches).select(
        *BOWLING_GRAIN, *measures
    )


# Mart


def combine_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine batting and bowling metrics per player and match."""
    return mart.combine_performances(*read_star(spark, data_dir).scorecards)


def enrich_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive dimension attributes for each performance."""
    attributes = [
        "player_name",
        "team_name",
        "match_date",
        "venue_name",
        "event_name",
        "winner_team_name",
    ]
    return _select_mart_columns(spark, data_dir, *attributes)


def opponent_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team and opponent IDs for each performance."""
    return _select_mart_columns(spark, data_dir, "team_id", "opponent_team_id")


def lookup_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opponent's ID and name for each performance."""
    return _select_mart_columns(
        spark, data_dir, "opponent_team_id", "opponent_team_name"
    )


def winning_player_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each performance was for the winning team."""
    return _select_mart_columns(
        spark, data_dir, "team_id", "winner_team_id", "is_winning_team_player"
    )


def _select_mart_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_star(spark, data_dir).mart.select("match_id", "player_id", *columns)
