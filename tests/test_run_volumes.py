"""Tests for which columns are sorted and shuffled by the writes in a warehouse run."""

import re

from creaseline.plans.warehouse import Warehouse
from tests.builders import create_dataframe, build_short_match
from tests.conftest import session_with
from tests.volumes import get_formatted_plan, get_sort_input_columns, capture_writes


def test_runs_do_not_sort_hashed_keys_or_shuffle_performances_by_player(
    spark, tmp_path, monkeypatch
):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_writes = capture_writes(session, monkeypatch, "fct_deliveries")
    mart_writes = capture_writes(session, monkeypatch, "player_match_performance")
    for source_rows in (
        build_short_match(),
        build_short_match() + build_short_match(match_id=2),
    ):
        models = Warehouse(session, str(tmp_path)).build(
            create_dataframe(session, source_rows)
        )
    assert (
        models["fct_deliveries"].count(),
        models["player_match_performance"].count(),
    ) == (22, 8)
    assert [
        get_sort_input_columns(df) & {"delivery_key", "runs_total"}
        for df in fact_writes
    ] == [{"runs_total"}] * 2
    assert [
        re.findall(r"hashpartitioning\(.*player_id", get_formatted_plan(df))
        for df in mart_writes
    ] == [[], []]
