"""Innings-level analytics: totals, over-by-over progression and partnerships."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_LEGAL_BALL, IS_WICKET, by_innings
from creaseline.functions.expressions import quote_identifiers, named_exprs, total
from creaseline.functions.rates import rounded_ratio
from creaseline.models.records import INNINGS_KEY, OVER_KEY, ball_records
from creaseline.models.windows import ORDER_IN_INNINGS, MatchWindows
from creaseline.operators.reshape import deduplicate_and_max_by_key, filter_not_null
from creaseline.sources.schemas import BALL_KEY, EXTRAS_COLUMNS


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """Return runs, wickets, legal balls, extras by type and run rate per innings, including super overs."""
    teams = (
        filter_not_null(deliveries, BALL_KEY)
        .select(*INNINGS_KEY, *named_exprs(batting_team=by_innings("team_1", "team_2")))
        .transform(deduplicate_and_max_by_key, INNINGS_KEY, ["batting_team"])
    )
    agg_exprs = named_exprs(
        runs=total("runs_total"),
        wickets="count_if(is_wicket)",
        legal_balls=f"count_if({IS_LEGAL_BALL})",
        **{column.removeprefix("extras_"): total(column) for column in EXTRAS_COLUMNS},
    )
    totals = (
        _scored_balls(deliveries, *EXTRAS_COLUMNS).groupBy(*INNINGS_KEY).agg(*agg_exprs)
    )
    return teams.join(totals, list(INNINGS_KEY)).select(
        "*", *named_exprs(run_rate=rounded_ratio("6 * runs", "legal_balls"))
    )


def _scored_balls(deliveries: DataFrame, *additional_columns: str) -> DataFrame:
    """Return ``runs_total`` and ``is_wicket`` per ball. Omitting string columns avoids a sort-based aggregation."""
    return ball_records(
        deliveries.selectExpr("*", f"{IS_WICKET} AS is_wicket"),
        "runs_total",
        "is_wicket",
        *additional_columns,
    )


def over_totals(deliveries: DataFrame, windows: MatchWindows) -> DataFrame:
    """Return ``runs`` and ``wickets`` per over, with the innings' cumulative ``score`` and ``wickets_down``."""
    agg_exprs = named_exprs(runs=total("runs_total"), wickets="count_if(is_wicket)")
    overs = windows.gather(_scored_balls(deliveries)).groupBy(*OVER_KEY).agg(*agg_exprs)
    return windows.running(
        overs, INNINGS_KEY, ["over_number"], score="runs", wickets_down="wickets"
    )


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Return :func:`over_totals` with the chasing team's lead over the first-innings score after the same over."""
    windows = MatchWindows(deliveries)
    overs = over_totals(deliveries, windows)
    # Ordering by over, then innings, puts each first-innings over just before the matching second-innings over.
    with_first_score = windows.running(
        overs,
        ["match_id"],
        ["over_number", "innings"],
        first_score="if(innings = 1, runs, 0)",
    )
    return windows.overall(
        with_first_score, ["match_id"], has_first="max(innings = 1)"
    ).select(
        *overs.columns,
        *named_exprs(
            runs_ahead="if(innings = 2 AND has_first, score - first_score, NULL)"
        ),
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Return each partnership's initial pair of batters, runs added, and the player whose wicket ended it."""
    balls = ball_records(
        deliveries,
        "batter",
        "non_striker",
        "runs_total",
        "wicket_kind",
        "wicket_player_out",
    )
    sort_key = f"struct({quote_identifiers(ORDER_IN_INNINGS)})"
    return (
        MatchWindows(deliveries)
        .running(
            balls,
            INNINGS_KEY,
            ORDER_IN_INNINGS,
            fallen=f"int({IS_WICKET})",
            score="coalesce(runs_total, 0)",
        )
        .groupBy(
            *INNINGS_KEY,
            *named_exprs(stand_number=f"int(fallen + if({IS_WICKET}, 0, 1))"),
        )
        .agg(
            *named_exprs(
                batter_a=f"min_by(least(batter, non_striker), {sort_key})",
                batter_b=f"min_by(greatest(batter, non_striker), {sort_key})",
                balls="count(*)",
                runs=total("runs_total"),
                score_at_end=f"max_by(score, {sort_key})",
                is_unbroken="count(wicket_kind) = 0",
                player_out=f"max(wicket_player_out) FILTER (WHERE {IS_WICKET})",
            )
        )
    )
