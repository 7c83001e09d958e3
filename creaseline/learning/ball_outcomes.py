"""Next-ball outcome probabilities, predicted from batter and bowler history and the match state."""

from datetime import date

from pyspark.sql import DataFrame

from creaseline.functions.expressions import double, string_literal, named_exprs, total
from creaseline.learning.features import (
    FORMAT_FEATURES,
    INNINGS_PROGRESS,
    WICKETS_IN_HAND,
)
from creaseline.learning.training import (
    SCORING_START_DATE,
    Classifier,
    get_balls_with_split,
    get_matches_with_split,
)
from creaseline.operators.joins import join_broadcast_or_salted
from creaseline.operators.reshape import filter_not_null, unpivot_groups
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize, scratch_scope
from creaseline.sources.sinks import write_table
from creaseline.sources.table import Table

OUTCOMES = ("wicket", "boundary", "run", "dot")

# Smoothing pseudo-count, in balls. Shrinks the rates of players with small samples towards the global mean.
_PRIOR_BALLS = 150

_ROLES = ("batter", "bowler")
_NUMBERS = range(len(OUTCOMES))
_OUTCOME_NUMBER = "CASE WHEN is_wicket THEN 0 WHEN runs_batter >= 4 THEN 1 WHEN runs_batter >= 1 THEN 2 ELSE 3 END"
_MATCH_STATE_FEATURES = {
    "powerplay": "int(powerplay)",
    "progress": INNINGS_PROGRESS,
    "closing_overs": f"int({INNINGS_PROGRESS} >= 0.8)",
    "wickets_in_hand": f"sqrt({WICKETS_IN_HAND})",
    "chasing": "int(innings = 2)",
    **FORMAT_FEATURES,
}


def ball_outcome_model(
    raw: DataFrame, model_path: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return each ball of the holdout matches with its actual outcome and predicted outcome probabilities.

    The saved model consists of a table of per-player training outcome counts and a logistic regression.
    The predictions are written alongside it.
    """
    with scratch_scope(raw.sparkSession):
        return write_table(
            _predict_ball_outcomes(raw, model_path, scored_from),
            Table(raw.sparkSession, f"{model_path}/scored"),
        )


def _predict_ball_outcomes(
    raw: DataFrame, model_path: str, scored_from: date
) -> DataFrame:
    columns = ["batter", "bowler", "powerplay", "runs_batter"]
    balls = materialize(
        get_balls_with_split(
            raw, columns, get_matches_with_split(raw, ["overs", "gender"], scored_from)
        )
        .select("*", *named_exprs(outcome=_OUTCOME_NUMBER))
        .filter("runs_batter >= 0")
        .drop("runs_batter", "is_wicket")
    )
    player_stats = write_table(
        _count_player_outcomes(balls.filter("is_training")),
        Table(raw.sparkSession, f"{model_path}/players"),
    )
    for role in _ROLES:
        role_stats = player_stats.filter(f"role = {string_literal(role)}").selectExpr(
            "player", "struct(balls, outcomes)"
        )
        balls = join_broadcast_or_salted(
            balls, role_stats.toDF(role, f"{role}_record"), [role]
        )

    model = Classifier(
        f"{model_path}/regression",
        _MATCH_STATE_FEATURES | _player_tendency_features(player_stats),
    )
    model.train(balls.filter("is_training"), "outcome", classes=len(OUTCOMES))
    return model.score(balls.filter("NOT is_training")).selectExpr(
        *BALL_KEY,
        f"elt(outcome + 1, {', '.join(map(string_literal, OUTCOMES))}) AS outcome",
        *(f"chances[{index}] AS p_{outcome}" for index, outcome in enumerate(OUTCOMES)),
    )


def _count_player_outcomes(training_df: DataFrame) -> DataFrame:
    role_groups = [(string_literal(role), role) for role in _ROLES]
    count_exprs = ", ".join(f"count_if(outcome = {index})" for index in _NUMBERS)
    return (
        filter_not_null(
            unpivot_groups(
                training_df, ["role", "player"], role_groups, keep=["outcome"]
            ),
            ["player"],
        )
        .groupBy("role", "player")
        .agg(*named_exprs(balls="count(*)", outcomes=f"array({count_exprs})"))
    )


def _player_tendency_features(player_stats: DataFrame) -> dict[str, str]:
    """Build log ratios of each player's smoothed outcome rates to the global rates; null for unseen players.

    Training balls use leave-one-out counts to avoid target leakage. Holdout balls are never in the counts.
    """
    global_counts = [
        count + 1
        for count in player_stats.selectExpr(
            *(total(f"outcomes[{index}]") for index in _NUMBERS)
        ).first()
    ]
    features = {}
    for role in _ROLES:
        ball_count = f"{role}_record.balls - int(is_training)"
        for index, outcome in enumerate(OUTCOMES):
            outcome_count = f"{role}_record.outcomes[{index}] - int(is_training AND outcome = {index})"
            scaled_count = f"({outcome_count}) / {double(global_counts[index] / sum(global_counts))}"
            features[f"{role}_{outcome}"] = (
                f"ln(({scaled_count} + {_PRIOR_BALLS}) / ({ball_count} + {_PRIOR_BALLS}))"
            )
    return features
