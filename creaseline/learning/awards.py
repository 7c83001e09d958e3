"""Player-of-the-match award prediction."""

from datetime import date

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_BOWLERS_WICKET, by_innings
from creaseline.functions.expressions import named_exprs, total
from creaseline.learning.training import (
    SCORING_START_DATE,
    Classifier,
    get_matches_with_split,
)
from creaseline.models.records import ball_records
from creaseline.models.windows import MatchWindows
from creaseline.operators.joins import join_broadcast_or_salted
from creaseline.operators.reshape import filter_not_null, unpivot_groups
from creaseline.sources.scratch import materialize

# Approximate value of a wicket in runs. Only used to compare batters and bowlers on a common scale
# within a match; the model learns its own weights for runs and wickets.
_RUNS_PER_WICKET = 20

_FIGURES = ("runs", "balls_faced", "wickets", "balls_bowled", "conceded")
_FEATURES = {
    **{metric: f"{metric} / best_impact" for metric in _FIGURES},
    "won": "int(has_won)",
    "winning_impact": "int(has_won) * impact / best_impact",
    "share_of_team_best": "impact / team_best_impact",
    "is_best": "int(impact = best_impact)",
    "is_best_winner": "int(has_won AND impact = team_best_impact)",
}


def player_of_match_model(
    raw: DataFrame, model_path: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Rank the batters and bowlers in each holdout match by model score, and flag the actual award winner."""
    matches = get_matches_with_split(
        raw, ["player_of_match", "winner", "team_1", "team_2"], scored_from
    )
    windows = MatchWindows(raw)
    candidates = (
        windows.gather(_performances(raw))
        .transform(
            join_broadcast_or_salted,
            filter_not_null(matches, ["player_of_match"]),
            ["match_id"],
            "inner",
        )
        .select(
            "match_id",
            "player",
            "is_training",
            *_FIGURES,
            *named_exprs(
                won_award="player = player_of_match",
                has_won="coalesce(winner = if(leaning > 0, team_1, team_2), false)",
                impact=f"runs + {_RUNS_PER_WICKET} * wickets",
            ),
        )
    )
    candidates = windows.overall(
        candidates, ["match_id", "has_won"], team_best_impact="max(greatest(impact, 1))"
    )
    candidates = materialize(
        windows.overall(candidates, ["match_id"], best_impact="max(team_best_impact)")
    )

    model = Classifier(model_path, _FEATURES)
    model.train(candidates.filter("is_training"), "won_award")
    columns = ["match_id", "player", "won_award"]
    scored_df = model.score(candidates.filter("NOT is_training")).selectExpr(
        *columns, "-margins[1] AS best_first"
    )
    ranked_df = windows.running(
        scored_df, ["match_id"], ["best_first", "player"], rank="1"
    )
    return ranked_df.selectExpr(
        *columns, "-best_first AS award_score", "int(rank) AS predicted_rank"
    )


def _performances(raw: DataFrame) -> DataFrame:
    """Aggregate batting and bowling stats per match and player. ``leaning`` is positive for team 1 players."""
    contributions = unpivot_groups(
        ball_records(
            raw, "batter", "bowler", "runs_batter", "runs_total", "wicket_kind"
        ),
        ["player", "leaning", *_FIGURES],
        [
            ("batter", by_innings("1", "-1"), "runs_batter", "1", "0", "0", "0"),
            (
                "bowler",
                by_innings("-1", "1"),
                "0",
                "0",
                f"int({IS_BOWLERS_WICKET})",
                "1",
                "runs_total",
            ),
        ],
        keep=["match_id"],
    )
    agg_exprs = {metric: total(metric) for metric in ("leaning", *_FIGURES)}
    return (
        filter_not_null(contributions, ["player"])
        .groupBy("match_id", "player")
        .agg(*named_exprs(**agg_exprs))
    )
