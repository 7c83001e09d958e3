"""Tests for the warehouse models on one short match, using hand-calculated expected values."""

from datetime import date

import pytest

from creaseline.models.dimensions import (
    dim_dates,
    dim_officials,
    player_name_resolution,
)
from creaseline.models.facts import fct_deliveries
from creaseline.models.scorecards import batting_scorecard, bowling_scorecard
from creaseline.models.staging import stage_deliveries
from creaseline.models.star import Star
from tests.builders import ball, create_dataframe, build_roster, build_short_match
from tests.compare import assert_results_equal, collect_sorted_rows

BATTING_COLUMNS = [
    "batter_id",
    "total_runs",
    "balls_faced",
    "fours",
    "sixes",
    "is_out",
    "strike_rate",
]


@pytest.fixture(scope="module")
def star(spark) -> Star:
    return Star.of(
        create_dataframe(
            spark,
            build_short_match(
                toss_winner="Beta", toss_decision="bat", balls_per_over=5
            ),
        )
    )


def test_batting_counts_wides_and_only_striker_dismissals(star):
    assert collect_sorted_rows(star.scorecards[0], *BATTING_COLUMNS) == [
        ("iA1", 14, 7, 2, 1, 1, 200.0),
        ("iB1", 1, 3, 0, 0, 1, 33.33),
        ("iB2", 0, 1, 0, 0, 0, 0.0),
    ]


def test_bowling_counts_all_runs_as_conceded_and_uses_six_ball_overs(star):
    bowling_df = star.scorecards[1]
    assert collect_sorted_rows(bowling_df, "bowler_id", *bowling_df.columns[5:]) == [
        ("iA3", 4, 0.4, 2, 0, 2, 0, 0, None, None, 3.0, None, None),
        ("iB1", 7, 1.1, 20, 1, 2, 2, 1, 1, 1, 17.14, 20.0, 7.0),
    ]


def test_standalone_scorecards_match_single_pass_scorecards(star):
    for build_scorecard, single_pass_df in zip(
        [batting_scorecard, bowling_scorecard], star.scorecards
    ):
        assert_results_equal(
            build_scorecard(star.fact, star.matches, star.dimensions.players),
            single_pass_df,
        )


def test_mart_lists_strikers_and_bowlers_with_team_1_batting_first(star):
    name_columns = ["player_name", "team_name", "opponent_team_name"]
    assert collect_sorted_rows(
        star.mart,
        *name_columns,
        "total_runs",
        "runs_conceded",
        "is_winning_team_player"
    ) == [
        ("A1", "Alpha", "Beta", 14, None, True),
        ("A3", "Alpha", "Beta", None, 2, True),
        ("B1", "Beta", "Alpha", 1, 20, False),
        ("B2", "Beta", "Alpha", 0, None, False),
    ]


def test_fact_has_one_row_per_delivery_and_null_id_for_unlisted_fielder(star):
    fact_rows = collect_sorted_rows(
        star.fact, "innings", "delivery_in_over", "delivery_key", "wicket_fielder1_id"
    )
    assert len(fact_rows) == 11
    assert fact_rows[0][2] == "f5b03492dcd4eff356efd39fae5423c3"
    assert [fielder_id for *_, fielder_id in fact_rows[5:7]] == ["iB2", None]


def test_resolving_to_all_ids_fans_out_deliveries(star):
    fact_df = fct_deliveries(star.staged, star.dimensions, resolution="all")
    batting_rows = collect_sorted_rows(
        batting_scorecard(fact_df, star.matches, star.dimensions.players),
        *BATTING_COLUMNS[:3]
    )
    assert fact_df.count() == 184
    assert len(batting_rows) == 6 and {("A1", 56, 60), ("iA1", 56, 60)} <= set(
        batting_rows
    )


def test_unknown_resolution_raises_value_error(star):
    with pytest.raises(ValueError, match="resolution"):
        fct_deliveries(star.staged, star.dimensions, resolution="first")


def test_dim_dates_uses_iso_weeks_and_sunday_as_day_zero(star):
    (date_row,) = collect_sorted_rows(dim_dates(star.staged))
    assert date_row == (
        20210103,
        date(2021, 1, 3),
        2021,
        1,
        3,
        0,
        3,
        53,
        1,
        "Sunday",
        "January",
    )


def test_dim_officials_has_one_row_per_official_and_role(spark):
    official_fields = {
        "umpire_1_id": "u",
        "umpire_2_id": "u",
        "tv_umpires_id": "u",
        "match_referees": "No Id",
    }
    officials_df = dim_officials(
        stage_deliveries(create_dataframe(spark, build_short_match(**official_fields)))
    )
    assert collect_sorted_rows(officials_df) == [
        ("u", None, "TV Umpire"),
        ("u", None, "Umpire"),
    ]


def test_super_overs_have_null_team_and_fan_out_in_mart(spark):
    match_rows = build_short_match()
    tied_match_rows = [
        *match_rows,
        match_rows[0] | ball(3, 1, "B1 B2 A3", 2),
        match_rows[0] | ball(4, 1, "A1 A2 B1", 3),
    ]
    all_rounder_df = Star.of(create_dataframe(spark, tied_match_rows)).mart.filter(
        "player_id = 'iB1'"
    )
    assert collect_sorted_rows(
        all_rounder_df, "total_runs", "runs_conceded", "team_name"
    ) == [
        (1, 3, "Beta"),
        (1, 20, "Beta"),
        (2, 3, None),
        (2, 20, "Beta"),
    ]


def test_match_with_two_versions_is_double_counted(spark):
    first_row, *remaining_rows = build_short_match()
    star = Star.of(
        create_dataframe(
            spark, [first_row | {"toss_decision": "field"}, *remaining_rows]
        )
    )
    assert star.matches.count() == 2
    assert collect_sorted_rows(star.scorecards[0], *BATTING_COLUMNS)[0] == (
        "iA1",
        28,
        14,
        4,
        2,
        1,
        200.0,
    )


def test_missing_match_attributes_yield_nulls_without_dropping_rows(spark):
    star = Star.of(
        create_dataframe(
            spark,
            build_short_match(
                city=None, dates_1="2021-02-30", season=None, winner=None
            ),
        )
    )
    columns = [
        "event_name",
        "venue_name",
        "match_date",
        "match_month",
        "match_day_name",
        "is_winning_team_player",
    ]
    assert (
        collect_sorted_rows(star.mart, *columns)
        == [("League", None, None, None, None, None)] * 4
    )
    assert dim_dates(star.headers).isEmpty()


def test_name_resolves_to_smallest_registered_id_or_falls_back_to_name(spark):
    star = Star.of(
        create_dataframe(
            spark,
            build_short_match(
                **build_roster(1, [("z", "A1"), ("y", "A1"), (None, "A3")])
            ),
        )
    )
    resolved_rows = collect_sorted_rows(player_name_resolution(star.dimensions.players))
    assert resolved_rows[:3] == [
        ("A1", "y", 2, True),
        ("A2", "A2", 0, False),
        ("A3", "A3", 0, False),
    ]
