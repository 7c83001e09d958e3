"""Team analytics: league standings, head-to-head records, win streaks and review outcomes."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_LEGAL_BALL, IS_REGULAR_INNINGS
from creaseline.functions.expressions import named_exprs, total
from creaseline.models.records import ball_records, unpivot_match_sides, match_records
from creaseline.operators.joins import bitmap_filter
from creaseline.operators.ordering import scan_in_order, with_rank_counts
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.schemas import BALL_KEY, SIDES
from creaseline.sources.scratch import materialize

_RESULT_AGGREGATES = {
    "played": "count(*)",
    "won": "count_if(winner = team)",
    "lost": "count_if(winner = opponent)",
    "undecided": "count_if(winner IS NULL OR winner NOT IN (team, opponent))",
}


def team_standings(raw_df: DataFrame) -> DataFrame:
    """Compute each season's league-stage standings with net run rate. A win earns two points, an undecided match one."""
    matches = match_records(
        raw_df, "event_name", "season", "event_stage", "team_1", "team_2", "winner"
    )
    league_matches = matches.filter("event_stage IS NULL AND team_1 != team_2")
    innings_totals = (
        ball_records(
            raw_df.filter(IS_REGULAR_INNINGS),
            "runs_total",
            "extras_wides",
            "extras_noballs",
        )
        .groupBy("match_id")
        .agg(
            *named_exprs(
                **{
                    f"runs_{side}": total(f"if(innings = {side}, runs_total, 0)")
                    for side in SIDES
                }
            ),
            *named_exprs(
                **{
                    f"balls_{side}": f"count_if(innings = {side} AND {IS_LEGAL_BALL})"
                    for side in SIDES
                }
            ),
        )
    )
    standings = (
        unpivot_match_sides(league_matches.join(innings_totals, "match_id", "left"))
        .groupBy("event_name", "season", "team")
        .agg(
            *named_exprs(
                **_RESULT_AGGREGATES,
                points=f"2 * {_RESULT_AGGREGATES['won']} + {_RESULT_AGGREGATES['undecided']}",
                net_run_rate=f"{_run_rate('side = 1')} - {_run_rate('side = 2')}",
            )
        )
    )
    ranked_df = with_rank_counts(
        materialize(standings), ["event_name", "season"], ["points", "won"]
    )
    return ranked_df.selectExpr(*standings.columns, "int(rows_ahead + 1) AS position")


def _run_rate(first_innings_condition: str) -> str:
    """Aggregate runs per six legal balls, using a match's first innings if the condition holds, else its second."""
    runs, balls = (
        f"sum(if({first_innings_condition}, {metric}_1, {metric}_2))"
        for metric in ("runs", "balls")
    )
    return f"try_divide(6 * {runs}, {balls})"


def team_head_to_head(raw_df: DataFrame) -> DataFrame:
    """Aggregate results per team and opponent, with the largest winning margins and the latest match date."""
    matches = match_records(
        raw_df, "team_1", "team_2", "winner", "by_runs", "by_wickets", "dates_1"
    )
    return (
        unpivot_match_sides(matches.filter("team_1 != team_2"))
        .groupBy("team", "opponent")
        .agg(
            *named_exprs(
                **_RESULT_AGGREGATES,
                best_win_by_runs="max(by_runs) FILTER (WHERE winner = team)",
                best_win_by_wickets="max(by_wickets) FILTER (WHERE winner = team)",
                last_played="max(match_date)",
            )
        )
    )


def team_win_streaks(raw_df: DataFrame) -> DataFrame:
    """Return each team's longest win streak (the earliest on a tie) and its current streak."""
    matches = match_records(raw_df, "team_1", "team_2", "winner", "dates_1").filter(
        "match_date IS NOT NULL"
    )
    results = (
        unpivot_match_sides(matches)
        .filter("team IS NOT NULL AND (side = 1 OR team IS DISTINCT FROM opponent)")
        .selectExpr("team", "match_date", "match_id", "winner <=> team AS is_win")
    )
    # Gaps and islands: wins in the same streak share the same running count of non-wins.
    streaks = (
        scan_in_order(
            results,
            ["team"],
            ["match_date", "match_id"],
            totals={"setbacks": "int(NOT is_win)"},
        )
        .groupBy("team", "setbacks")
        .agg(
            *named_exprs(
                matches="count(*)",
                wins="count_if(is_win)",
                first_win="min(match_date) FILTER (WHERE is_win)",
                last_win="max(match_date) FILTER (WHERE is_win)",
            )
        )
    )
    longest_streak_expr = "max(struct(wins, -setbacks, first_win, last_win))"
    return streaks.groupBy("team").agg(
        *named_exprs(
            played="sum(matches)",
            won="sum(wins)",
            longest_streak="max(wins)",
            streak_start=f"{longest_streak_expr}.first_win",
            streak_end=f"{longest_streak_expr}.last_win",
            current_streak="max_by(wins, setbacks)",
        )
    )


def team_review_records(raw_df: DataFrame) -> DataFrame:
    """Count each team's reviews per season by outcome: upheld, umpire's call or wasted."""
    reviewed_df = bitmap_filter(
        raw_df, filter_not_null(raw_df, ["review_by"]).select(*BALL_KEY)
    )
    balls = ball_records(
        reviewed_df,
        "event_name",
        "season",
        "review_by",
        "review_decision",
        "review_umpires_call",
    )
    is_upheld = "review_decision <=> 'upheld'"
    return (
        filter_not_null(balls, ["review_by"])
        .groupBy("event_name", "season", *named_exprs(team="review_by"))
        .agg(
            *named_exprs(
                reviews="count(*)",
                upheld=f"count_if({is_upheld})",
                umpires_calls=f"count_if(review_umpires_call AND NOT {is_upheld})",
            )
        )
        .select(
            "*",
            *named_exprs(
                wasted="reviews - upheld - umpires_calls",
                success_rate="upheld / reviews",
            ),
        )
    )
