"""Tests for reports on a few deliveries, with expected values hand-calculated from the rules of cricket."""

from datetime import date

import pytest

from creaseline.analytics import cards, careers, feats, innings, teams
from creaseline.models.star import Star
from creaseline.quality.results import match_result_audit
from creaseline.quality.source_audits import delivery_sequence_gaps
from creaseline.quality.validation import validate_deliveries
from tests.builders import ball, create_dataframe, build_short_match, wicket
from tests.compare import assert_results_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def sent_twice(spark):
    return create_dataframe(spark, build_short_match() * 2)


def test_batting_card_excludes_wides_and_includes_non_striker_run_outs(sent_twice):
    assert collect_sorted_rows(
        cards.official_batting_card(sent_twice).drop("match_id")
    ) == [
        (1, "A1", 1, 14, 6, "caught", True),
        (1, "A2", 2, 0, 0, "run out", True),
        (1, "A3", 3, 0, 0, None, False),
        (2, "B1", 1, 1, 3, "retired hurt", False),
        (2, "B2", 2, 0, 1, "run out", True),
        (2, "B3", 3, 0, 0, None, False),
    ]


def test_bowlers_are_not_charged_for_byes(sent_twice):
    assert collect_sorted_rows(
        cards.official_bowling_figures(sent_twice).drop("match_id", "innings")
    ) == [
        ("A3", 4, "0.4", 0, 1, 0, 1),
        ("B1", 5, "0.5", 0, 16, 1, 1),
    ]


def test_fielding_credits_substitute_catches_and_both_run_out_fielders(sent_twice):
    fielding_rows = collect_sorted_rows(
        cards.fielding_records(sent_twice), "fielder", "catches", "run_outs"
    )
    assert fielding_rows == [("A1", 0, 1), ("B2", 0, 1), ("B3", 0, 1), ("Sub", 1, 0)]


def test_wicket_is_attributed_to_the_partnership_it_ends(sent_twice):
    assert collect_sorted_rows(
        innings.partnerships(sent_twice)
        .filter("innings = 1")
        .drop("match_id", "innings")
    ) == [
        (1, "A1", "A2", 6, 20, 20, False, "A2"),
        (2, "A1", "A3", 1, 0, 20, False, "A1"),
    ]


def test_name_variant_does_not_double_count_career_stats(spark):
    star = Star.of(
        create_dataframe(
            spark, build_short_match(player_of_match_id="iB1", player_of_match="b one")
        )
    )
    batting_df, bowling_df = star.scorecards
    assert batting_df.filter("batter_id = 'iB1'").count() == 2
    players_df = star.dimensions.players
    assert ("B1", 1, 1) in collect_sorted_rows(
        careers.career_batting(batting_df, players_df), "batter_name", "innings", "runs"
    )
    assert ("B1", 1, 20) in collect_sorted_rows(
        careers.career_bowling(bowling_df, players_df), "bowler_name", "innings", "runs"
    )
    assert ("iB1", 1) in collect_sorted_rows(
        careers.batting_form(batting_df), "batter_id", "runs"
    )


def test_hat_trick_can_span_overs_but_is_broken_by_wide(spark):
    wicket_fields = {"match_id": 1, **wicket("bowled", "A1")}
    deliveries = [
        ball(1, 5, "A1 A2 B1", 0, **wicket_fields),
        ball(1, 6, "A1 A2 B1", 0, **wicket_fields),
        ball(1, 1, "A2 A1 B2", 4, match_id=1, over_number=1),
        ball(1, 1, "A1 A2 B1", 0, over_number=2, **wicket_fields),
        ball(1, 2, "A1 A2 B1", 0, match_id=1, over_number=2, extras_wides=1),
        ball(1, 3, "A1 A2 B1", 0, over_number=2, **wicket_fields),
    ]
    assert collect_sorted_rows(
        feats.wicket_streaks(create_dataframe(spark, deliveries))
    ) == [(1, 1, 0, 5, "B1", 3, True)]


def test_sequence_gaps_are_reported_only_below_highest_observed_number(spark):
    delivery_positions = [(0, 1), (0, 4), (3, 2)]
    deliveries = [
        ball(1, delivery_number, "A1 A2 B1", 0, match_id=1, over_number=over_number)
        for over_number, delivery_number in delivery_positions
    ]
    gaps = collect_sorted_rows(
        delivery_sequence_gaps(create_dataframe(spark, deliveries)).drop(
            "match_id", "innings"
        )
    )
    assert gaps == [("delivery", 0, 2, 3), ("delivery", 3, 1, 1), ("over", None, 1, 2)]


def test_longest_win_streak_breaks_ties_by_earliest_start(spark):
    winners = ["Alpha", "Alpha", None, "Alpha", "Alpha", "Beta", "Alpha"]
    match_rows = [
        build_short_match(match_id=day, dates_1=f"2021-01-0{day}", winner=winner)[0]
        for day, winner in enumerate(winners, 1)
    ]
    alpha_row, _ = collect_sorted_rows(
        teams.team_win_streaks(create_dataframe(spark, match_rows))
    )
    assert alpha_row == ("Alpha", 7, 5, 2, date(2021, 1, 1), date(2021, 1, 2), 1)


def test_match_results_are_reconciled_with_run_totals(spark):
    result_overrides = [
        {"by_runs": 18},
        {"by_runs": 17},
        {"winner": "Beta"},
        {"method": "D/L"},
    ]
    match_rows = [
        row
        for match_id, overrides in enumerate(result_overrides)
        for row in build_short_match(match_id=match_id, **overrides)
    ]
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            match_result_audit(create_dataframe(spark, match_rows)),
            "match_id",
            "verdict",
        )
    ]
    assert verdicts == ["agrees", "other_margin", "other_winner", "not_decided_by_runs"]


def test_union_of_accepted_and_quarantined_rows_equals_source(spark, tmp_path):
    match_rows = build_short_match()
    source_df = create_dataframe(
        spark, [*match_rows, match_rows[0] | {"dates_1": "TBD", "runs_total": -1}]
    )
    accepted_df, quarantined_df = validate_deliveries(source_df, str(tmp_path))
    assert collect_sorted_rows(quarantined_df, "reasons") == [
        ("repeated_key",),
        ("repeated_key,bad_date,bad_runs",),
    ]
    assert_results_equal(accepted_df.union(quarantined_df.drop("reasons")), source_df)
