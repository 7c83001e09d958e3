"""The player match performance mart.

Super overs, alternate name spellings and conflicting match versions produce multiple rows per player and match,
so compute career totals from the scorecards rather than from this table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from creaseline.functions.cricket import is_winner, opponent_team
from creaseline.functions.dates import date_of_key, day_name, month_name
from creaseline.functions.expressions import quote_identifiers, named_exprs
from creaseline.models.dimensions import Dimensions
from creaseline.operators.checks import find_duplicate_keys
from creaseline.operators.joins import (
    hint_each_by_size,
    can_broadcast_each,
    choose_join_strategy,
    join_null_safe,
    join_bitmap_filtered,
)
from creaseline.sources.scratch import materialize

# Scorecard measures in output order. Names that would be ambiguous in the mart get a prefix.
_BATTING_MEASURES = "total_runs balls_faced fours sixes is_out strike_rate scored_hundred scored_fifty".split()
_BOWLING_MEASURES = (
    "balls_bowled overs_bowled_decimal runs_conceded wickets_taken dot_balls fours_conceded sixes_conceded "
    "wides noballs economy_rate bowling_average bowling_strike_rate"
).split()
_MEASURE_ALIASES = {
    **{measure: f"batting_{measure}" for measure in ("fours", "sixes", "strike_rate")},
    **{
        measure: f"bowling_{measure}"
        for measure in ("fours_conceded", "sixes_conceded")
    },
}
MEASURES = [
    _MEASURE_ALIASES.get(measure, measure)
    for measure in _BATTING_MEASURES + _BOWLING_MEASURES
]

_DATE_COLUMNS = ["match_date", "match_year", "match_month", "match_day_name"]
_VENUE_AND_EVENT_COLUMNS = [
    "venue_name",
    "venue_city",
    "event_name",
    "season",
    "match_type",
]
_PLAYER_AND_TEAM_COLUMNS = [
    "player_id",
    "player_name",
    "team_id",
    "team_name",
    "opponent_team_id",
    "opponent_team_name",
]
_RESULT_COLUMNS = [
    "match_result",
    "winner_team_id",
    "winner_team_name",
    "is_winning_team_player",
]


def player_match_performance(
    batting: DataFrame, bowling: DataFrame, matches: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return each player's batting and bowling per match, with date, venue, competition, teams and result.

    Player names in the scorecards must come from ``dimensions.players``.
    """
    performances = combine_performances(batting, bowling, keep_name=True)
    return enrich_with_dimensions(performances, matches, dimensions).selectExpr(
        "match_id",
        "match_number",
        "event_stage",
        *_DATE_COLUMNS,
        *_VENUE_AND_EVENT_COLUMNS,
        *_PLAYER_AND_TEAM_COLUMNS,
        *MEASURES,
        *_RESULT_COLUMNS,
    )


def combine_performances(
    batting: DataFrame, bowling: DataFrame, keep_name: bool = False
) -> DataFrame:
    """Combine each player's batting and bowling rows per match. Measures from a missing side are null.

    Equivalent to a full outer join of the scorecards on match and player. Unlike a join, the aggregation only needs
    partitioning by match, so a match's few dozen rows can then be joined to its attributes without another shuffle.
    """
    nested_batting = _nest_scorecard(batting, "batting", "batter", _BATTING_MEASURES)
    nested_bowling = _nest_scorecard(bowling, "bowling", "bowler", _BOWLING_MEASURES)
    combined = (
        nested_batting.unionByName(nested_bowling, allowMissingColumns=True)
        .repartition("match_id")
        .groupBy("match_id", "player_id")
        .agg(
            *named_exprs(
                batting="collect_list(batting)", bowling="collect_list(bowling)"
            )
        )
        .selectExpr("* EXCEPT (batting)", "inline_outer(batting)")
        .selectExpr("* EXCEPT (bowling)", "inline_outer(bowling)")
    )
    return combined.selectExpr(
        "match_id",
        "player_id",
        *(["coalesce(batter_name, bowler_name) AS player_name"] if keep_name else []),
        *(
            f"coalesce(batting_{column}, bowling_{column}) AS {column}"
            for column in ("team_id", "date_key")
        ),
        *(
            f"{measure} AS {alias}"
            for measure, alias in zip(_BATTING_MEASURES + _BOWLING_MEASURES, MEASURES)
        ),
    )


def enrich_with_dimensions(
    performances: DataFrame, matches: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Add player, match, team and opponent attributes and a winning-team flag to each performance.

    Venue, competition and winner are looked up once per match, and dimensions are broadcast when small enough.
    Performances already partitioned by match then need no further shuffle.
    """
    venues, events, teams = hint_each_by_size(
        dimensions.venues, dimensions.events, dimensions.teams
    )
    date_expr = date_of_key("date_key")
    match_attributes = (
        matches.join(venues.withColumnRenamed("city", "venue_city"), "venue_id", "left")
        .join(events, "event_id", "left")
        .transform(_with_team_name, teams, "winner_team")
    )
    enriched = (
        _with_player_name(performances, dimensions.players)
        .join(match_attributes, "match_id", "left")
        .transform(_with_team_name, teams, "team")
        .transform(lookup_opponent, teams)
    )
    return enriched.select(
        "*",
        *named_exprs(
            match_date=date_expr,
            match_year=f"year({date_expr})",
            match_month=month_name(date_expr),
            match_day_name=day_name(date_expr),
            is_winning_team_player=is_winner("team_id", "winner_team_id"),
        ),
    )


def lookup_opponent(described: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the opposing team's id and name."""
    with_opponent_id = described.select(
        "*",
        *named_exprs(opponent_team_id=opponent_team("team_id", "team1_id", "team2_id")),
    )
    return _with_team_name(with_opponent_id, teams, "opponent_team")


def _nest_scorecard(
    scorecard: DataFrame, side: str, role: str, measures: list[str]
) -> DataFrame:
    """Select a scorecard's match and player ids and nest its detail columns in a struct named ``side``."""
    detail_columns = [
        column
        for column in scorecard.columns
        if column in (f"{side}_team_id", f"{role}_name", *measures)
    ]
    struct_expr = f"struct(match_date_key AS {side}_date_key, {quote_identifiers(detail_columns)})"
    return scorecard.selectExpr(
        "match_id", f"{role}_id AS player_id", f"{struct_expr} AS {side}"
    )


def _with_player_name(performances: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player_name``, returning one row per performance and spelling of the name.

    If the column already exists, only ids with multiple spellings are looked up; the rest are already correct.
    """
    if "player_name" not in performances.columns:
        return choose_join_strategy(performances)(performances, players, ["player_id"])
    multi_name_players = players.join(
        find_duplicate_keys(players, ["player_id"]), "player_id", "left_semi"
    )
    name_variants = materialize(
        multi_name_players.selectExpr(
            "player_id", "player_name AS _spelling", "true AS _is_respelt"
        )
    )
    if all(can_broadcast_each(name_variants)):
        joined = join_null_safe(performances, broadcast(name_variants), ["player_id"])
    else:
        joined = join_bitmap_filtered(
            materialize(performances), name_variants, ["player_id"], "left"
        )
    resolved_name = expr("if(_is_respelt, _spelling, player_name)")
    return joined.withColumn("player_name", resolved_name).drop(
        "_spelling", "_is_respelt"
    )


def _with_team_name(rows: DataFrame, teams: DataFrame, role: str) -> DataFrame:
    return rows.join(
        teams.selectExpr(f"team_id AS {role}_id", f"team_name AS {role}_name"),
        f"{role}_id",
        "left",
    )
