"""Forecasts based on match state. All features are available at prediction time."""

from datetime import date

from pyspark.sql import DataFrame

from creaseline.analytics.innings import over_totals
from creaseline.learning.features import FORMAT_FEATURES, WICKETS_IN_HAND
from creaseline.learning.training import (
    SCORING_START_DATE,
    Classifier,
    Regressor,
    get_balls_with_split,
    get_matches_with_split,
)
from creaseline.models.windows import MatchWindows
from creaseline.operators.joins import join_broadcast_or_salted
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize

# The standard deviation of future runs scales with sqrt(balls remaining), so win probability depends on
# (expected runs - runs required) / sqrt(balls remaining). The features are the terms of that ratio.
_SQRT_BALLS_REMAINING = "sqrt(greatest(balls_remaining, 0) + 1D)"
_RUNS_REQUIRED = "greatest(target_remaining, 0)"
_CHASE_FEATURES = {
    "needed": f"least({_RUNS_REQUIRED} / {_SQRT_BALLS_REMAINING}, 40)",
    "required_rate": f"ln(({_RUNS_REQUIRED} + 1D) / (greatest(balls_remaining, 0) + 1D))",
    "needed_per_wicket": f"ln(({_RUNS_REQUIRED} + 1D) / ({WICKETS_IN_HAND} + 0.5))",
    "time_left": f"least({_SQRT_BALLS_REMAINING}, 20)",
    "resources": f"least({_SQRT_BALLS_REMAINING}, 20) * sqrt({WICKETS_IN_HAND})",
    **{
        f"time_left_{name}": f"least({_SQRT_BALLS_REMAINING}, 20) * {flag}"
        for name, flag in FORMAT_FEATURES.items()
    },
}

_OVERS_LEFT = "(overs - 1D - over_number)"
_USABLE_OVERS = f"{_OVERS_LEFT} * (1 - exp(-4 * {WICKETS_IN_HAND} / {_OVERS_LEFT}))"
_RUN_RATE = "score / (over_number + 1D)"
_TOTAL_FEATURES = {
    "overs_left": _OVERS_LEFT,
    "usable_overs": _USABLE_OVERS,
    "resources": f"{_OVERS_LEFT} * {WICKETS_IN_HAND}",
    "evidence": f"{_USABLE_OVERS} * over_number / (over_number + 10D)",
    "pace": f"{_USABLE_OVERS} * over_number / (over_number + 10D) * {_RUN_RATE}",
    "short_overs": f"{_USABLE_OVERS} * int(balls_per_over < 6)",
    **{
        f"usable_overs_{name}": f"{_USABLE_OVERS} * {flag}"
        for name, flag in FORMAT_FEATURES.items()
    },
}


def chase_win_probability(
    raw: DataFrame, model_path: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return the chasing team's win probability after each ball of the holdout matches, with the actual result."""
    matches = get_matches_with_split(
        raw, ["winner", "team_1", "team_2", "overs", "gender"], scored_from
    )
    decided_matches = matches.filter("winner IN (team_1, team_2)")
    balls = get_balls_with_split(
        raw.filter("innings = 2"),
        ["target_remaining", "balls_remaining"],
        decided_matches,
    )
    states = balls.selectExpr(
        *BALL_KEY,
        "is_training",
        "overs",
        "gender",
        "target_remaining",
        "balls_remaining",
        "wickets_down + int(is_wicket) AS wickets_down",
        "winner <=> team_2 AS chase_won",
    )
    states = materialize(
        filter_not_null(states, ["target_remaining", "balls_remaining"])
    )
    model = Classifier(model_path, _CHASE_FEATURES)
    model.train(states.filter("is_training"), "chase_won")
    scored_df = model.score(states.filter("NOT is_training"))
    return scored_df.selectExpr(*BALL_KEY, "chase_won", "chances[1] AS win_probability")


def innings_score_forecast(
    raw: DataFrame, model_path: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return predicted and actual first-innings totals for holdout matches, after each over except the last."""
    matches = get_matches_with_split(
        raw, ["overs", "gender", "balls_per_over"], scored_from
    )
    windows = MatchWindows(raw)
    states = materialize(
        windows.overall(
            over_totals(raw.filter("innings = 1"), windows),
            ["match_id"],
            final_total="sum(runs)",
        )
        .transform(join_broadcast_or_salted, matches, ["match_id"], "inner")
        .filter("over_number BETWEEN 0 AND overs - 2L")
    )
    model = Regressor(model_path, _TOTAL_FEATURES)
    model.train(states.filter("is_training"), "final_total - score")
    return model.score(states.filter("NOT is_training")).selectExpr(
        "match_id",
        "over_number",
        "score",
        "final_total",
        "score + greatest(prediction, 0) AS predicted_total",
    )
