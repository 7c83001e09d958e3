"""Tests that scorecards reshuffle their aggregates only when a dimension is too large to broadcast."""

from creaseline.models.star import Star
from creaseline.plans.recovery import simulate_restart
from creaseline.plans.warehouse import Warehouse
from creaseline.session import BROADCAST_BYTES
from tests.builders import create_dataframe, build_short_match
from tests.compare import assert_results_equal
from tests.conftest import session_with
from tests.volumes import get_formatted_plan


def test_scorecards_choose_join_strategy_by_measured_size_after_restart(
    spark, tmp_path
):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_df = create_dataframe(
        session, build_short_match() + build_short_match(match_id=2)
    )
    restarted_models = simulate_restart(session, source_df, str(tmp_path))
    no_broadcast_models = Warehouse(
        session_with(spark, {BROADCAST_BYTES: "0"}), str(tmp_path)
    ).open()
    for model, expected_df in zip(
        ["batting_scorecard", "bowling_scorecard"], Star.of(source_df).scorecards
    ):
        assert "SortMergeJoin" not in get_formatted_plan(restarted_models[model])
        assert "BroadcastHashJoin" not in get_formatted_plan(no_broadcast_models[model])
        assert_results_equal(restarted_models[model], expected_df)
        assert_results_equal(no_broadcast_models[model], expected_df)
