"""Tests for per-task sort sizes and view shuffles when publishing to a catalog."""

import pyarrow.parquet as pq
import pytest

from creaseline.models.star import Star
from creaseline.plans.warehouse import Warehouse
from tests.builders import create_dataframe, build_short_match
from tests.compare import assert_results_equal
from tests.conftest import session_with
from tests.volumes import get_formatted_plan, get_shuffled_columns, capture_writes


@pytest.mark.parametrize("full_refresh", [False, True])
def test_skewed_month_is_sorted_in_bounded_ranges(
    spark, tmp_path, monkeypatch, full_refresh
):
    session = session_with(spark, {"spark.creaseline.sortRows": "20"})
    deliveries = [
        row
        for match in (1, None)
        for over in range(10)
        for row in build_short_match(match_id=match, over_number=over)
    ]
    star = Star.of(create_dataframe(session, deliveries))
    written_dfs = capture_writes(session, monkeypatch, "fct_deliveries")
    stored_df = Warehouse(session, str(tmp_path)).load_fact(
        star.staged, star.dimensions, full_refresh
    )
    assert_results_equal(stored_df, star.fact)
    assert max(pq.read_table(file).num_rows for file in stored_df.inputFiles()) <= 25
    assert get_shuffled_columns(*written_dfs) & {"delivery_key", "runs_total"} == {
        "runs_total"
    }


def test_ranges_do_not_split_matches_regardless_of_input_partitioning(spark, tmp_path):
    session = session_with(spark, {"spark.creaseline.sortRows": "20"})
    star = Star.of(
        create_dataframe(
            session,
            [row for match in range(21) for row in build_short_match(match_id=match)],
        ).repartition(3)
    )
    stored_df = Warehouse(session, str(tmp_path)).load_fact(
        star.staged, star.dimensions
    )
    match_ids_by_file = [
        set(pq.read_table(file)["match_id"].to_pylist())
        for file in stored_df.inputFiles()
    ]
    assert max(map(len, match_ids_by_file)) <= 3
    assert sorted(match for matches in match_ids_by_file for match in matches) == list(
        range(21)
    )


def test_published_scorecards_broadcast_small_dimensions(spark, tmp_path):
    session = spark.newSession()
    models = Warehouse(session, str(tmp_path)).build(
        create_dataframe(session, build_short_match()), database="measured"
    )
    reader_session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for model in ("batting_scorecard", "bowling_scorecard"):
        published_df = reader_session.table(f"measured.{model}")
        assert "SortMergeJoin" not in get_formatted_plan(published_df)
        assert_results_equal(published_df, models[model])
