"""Tests for how often a warehouse run shuffles and materializes the mart's metrics."""

import re

from creaseline.plans.warehouse import Warehouse
from tests.builders import create_dataframe, build_short_match
from tests.conftest import session_with
from tests.volumes import (
    get_formatted_plan,
    capture_intermediate_results,
    capture_writes,
)


def test_each_run_shuffles_metrics_once_and_writes_them_only_to_mart(
    spark, tmp_path, monkeypatch
):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    intermediate_dfs = capture_intermediate_results(session, monkeypatch)
    mart_writes = capture_writes(session, monkeypatch, "player_match_performance")
    for source_rows in (
        build_short_match(),
        build_short_match() + build_short_match(match_id=2),
    ):
        models = Warehouse(session, str(tmp_path)).build(
            create_dataframe(session, source_rows)
        )
    assert models["player_match_performance"].count() == 8
    assert not [df for df in intermediate_dfs if "total_runs" in df.columns]
    shuffle_pattern = r"\) Exchange\nInput .*\b(?:batting|total_runs)#.*\nArguments: hashpartitioning\((.*)\)"
    shuffle_keys = [
        [
            re.findall(r"(\w+)#", partitioning)
            for partitioning in re.findall(shuffle_pattern, get_formatted_plan(df))
        ]
        for df in mart_writes
    ]
    assert shuffle_keys == [[["match_id"]]] * 2
