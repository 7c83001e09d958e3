"""Tests that forecasts do not leak future data and that training requires convergence."""

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from creaseline.learning.awards import player_of_match_model
from creaseline.learning.ball_outcomes import ball_outcome_model
from creaseline.learning.match_state import (
    chase_win_probability,
    innings_score_forecast,
)
from creaseline.learning.projection import strike_rate_projection
from creaseline.learning.training import Classifier
from creaseline.models.records import match_records
from creaseline.session import run_concurrently
from creaseline.sources.readers import read_deliveries
from creaseline.sources.scratch import new_scratch_path
from tests.compare import assert_results_equal

LATER_BALLS_CONDITION = "over_number > 3 OR over_number = 3 AND delivery_number >= 1"
ALTERED_PLAY_EXPRS = {
    column: f"if({LATER_BALLS_CONDITION}, {value}, {column})"
    for column, value in {
        "runs_batter": 3,
        "runs_total": 3,
        "wicket_kind": "'bowled'",
        "target_remaining": 1,
    }.items()
}
ALTERED_RESULT_EXPRS = {
    "winner": "CASE winner WHEN team_1 THEN team_2 WHEN team_2 THEN team_1 END",
    "by_runs": "1",
}
EARLIER_OVERS_FILTER = pc.field("over_number") < 3
FIRST_CHANGED_BALL_FILTER = (pc.field("over_number") == 3) & (
    pc.field("delivery_number") == 1
)


@pytest.mark.parametrize(
    ("job", "changes", "unaffected", "truths"),
    [
        (
            chase_win_probability,
            ALTERED_PLAY_EXPRS | ALTERED_RESULT_EXPRS,
            EARLIER_OVERS_FILTER,
            ["chase_won"],
        ),
        (
            innings_score_forecast,
            ALTERED_PLAY_EXPRS | ALTERED_RESULT_EXPRS,
            EARLIER_OVERS_FILTER,
            ["final_total"],
        ),
        (
            ball_outcome_model,
            ALTERED_PLAY_EXPRS,
            FIRST_CHANGED_BALL_FILTER,
            ["outcome"],
        ),
        (
            player_of_match_model,
            {"player_of_match": "'Nobody'"},
            pc.scalar(True),
            ["won_award"],
        ),
        (
            lambda raw_df, _: strike_rate_projection(raw_df),
            ALTERED_PLAY_EXPRS,
            pc.scalar(True),
            ["later_strike_rate"],
        ),
    ],
    ids=["chase", "total", "outcome", "award", "projection"],
)
def test_predictions_do_not_leak_future_data(
    spark, awkward_dir, job, changes, unaffected, truths
):
    raw_df = read_deliveries(spark, awkward_dir).filter(
        "runs_batter >= 0 AND team_1 != team_2"
    )
    scored_match_ids = [
        row.match_id
        for row in match_records(raw_df, "dates_1")
        .filter("year(match_date) >= 2022")
        .collect()
    ]
    is_scored = col("match_id").isin(scored_match_ids)
    altered_df = raw_df.withColumns(
        {
            column: when(is_scored, F.expr(expr)).otherwise(raw_df[column])
            for column, expr in changes.items()
        }
    )
    before, after = run_concurrently(
        spark,
        lambda: job(raw_df, new_scratch_path(spark, "model"))
        .toArrow()
        .filter(unaffected),
        lambda: job(altered_df, new_scratch_path(spark, "model"))
        .toArrow()
        .filter(unaffected),
    )
    assert_results_equal(before.drop(truths), after.drop(truths), tolerance=1e-6)
    with pytest.raises(AssertionError):
        assert_results_equal(before, after, tolerance=1e-6)


def test_unconverged_model_raises_and_is_not_saved(spark, tmp_path, monkeypatch):
    training_df = spark.range(200).selectExpr("id % 7 AS x", "id % 7 + id % 5 > 5 AS y")
    Classifier(str(tmp_path / "settled"), {"x": "x"}).train(training_df, "y")
    monkeypatch.setattr("creaseline.learning.training.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError):
        Classifier(str(tmp_path / "unsettled"), {"x": "x"}).train(training_df, "y")
    assert [path.name for path in tmp_path.iterdir()] == ["settled"]
