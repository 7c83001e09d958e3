"""Tests that the mart takes player names from the scorecards and looks up only alternate spellings."""

import re

from creaseline.models.mart import combine_performances, enrich_with_dimensions
from creaseline.models.star import Star
from creaseline.sources.scratch import materialize
from tests.builders import create_dataframe, build_short_match
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.conftest import session_with
from tests.volumes import get_formatted_plan


def test_performances_are_not_shuffled_by_player(spark):
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mart_df = Star.of(create_dataframe(session, build_short_match())).mart
    assert collect_sorted_rows(mart_df, "player_id", "player_name") == [
        ("iA1", "A1"),
        ("iA3", "A3"),
        ("iB1", "B1"),
        ("iB2", "B2"),
    ]
    assert not re.search(r"hashpartitioning\(.*player_id", get_formatted_plan(mart_df))


def test_mart_has_rows_for_every_name_variant_including_null(either_spark):
    name_variants = {
        "team_2_player_4_id": "iB1",
        "team_2_player_4": "B One",
        "team_2_player_5_id": "iB1",
    }
    star = Star.of(create_dataframe(either_spark, build_short_match(**name_variants)))
    performances_df = materialize(combine_performances(*star.scorecards))
    enriched_df = enrich_with_dimensions(performances_df, star.matches, star.dimensions)
    mart_table = star.mart.toArrow()
    assert_results_equal(mart_table, enriched_df.select(mart_table.column_names))
    names = [
        name
        for player_id, name in collect_sorted_rows(
            mart_table, "player_id", "player_name"
        )
        if player_id == "iB1"
    ]
    assert names == ["B One"] * 9 + ["B1"] * 9 + [None] * 9
