"""Tests that check queries on the ``tests.worked`` dataset against hand-calculated values instead of reference SQL."""

from datetime import date

import pytest
from pytest import approx

from tests.compare import collect_sorted_rows
from tests.worked import make_timestamp

pytestmark = pytest.mark.parametrize("folder", ["worked"])

NET_RUN_RATE = 6 * (20 + 10) / (5 + 2) - 6 * (2 + 54) / (4 + 9)
RUNS_PER_BALL = 79 / 22
FIRST_DAY = date(2021, 1, 3)
LAST_DAY = date(2021, 2, 1)

EXPECTED_FULL_RESULTS = {
    "team_standings": [
        ("League", "2021", "Alpha", 2, 2, 0, 0, 4, approx(NET_RUN_RATE), 1),
        ("League", "2021", "Beta", 2, 0, 2, 0, 0, approx(-NET_RUN_RATE), 2),
    ],
    "team_head_to_head": [
        ("Alpha", "Beta", 2, 2, 0, 0, 18, 10, LAST_DAY),
        ("Beta", "Alpha", 2, 0, 2, 0, None, None, LAST_DAY),
    ],
    "venue_profile": [("Green", "Town", None, 2, 2, 1, 1, 37.0, 37.0, 54)],
    "venue_adjusted_scores": [
        (
            "Green",
            *batter_innings_key,
            balls,
            runs,
            approx(balls * RUNS_PER_BALL),
            rank,
            approx((7 - rank) / 6),
        )
        for *batter_innings_key, balls, runs, rank in [
            (1, 1, "A1", 7, 14, 2),
            (1, 2, "B1", 3, 1, 5),
            (1, 2, "B2", 1, 0, 6),
            (2, 1, "B1", 9, 54, 1),
            (2, 2, "A1", 1, 4, 4),
            (2, 2, "Sub", 1, 6, 3),
        ]
    ],
    "phase_scoring_rollup": [
        (0, None, None, None, 2, 22, 86, 4, 14, approx(6 * 86 / 22)),
        (1, "League", None, None, 2, 22, 86, 4, 14, approx(6 * 86 / 22)),
        (2, "League", "2021", None, 2, 22, 86, 4, 14, approx(6 * 86 / 22)),
        (3, "League", "2021", "death", 1, 9, 54, 0, 9, 36.0),
        (3, "League", "2021", "middle", 1, 11, 22, 4, 3, 12.0),
        (3, "League", "2021", "powerplay", 1, 2, 10, 0, 2, 30.0),
    ],
    "over_progression": [
        (1, 1, 0, 20, 2, 20, 2, None),
        (1, 2, 0, 2, 2, 2, 2, -18),
        (2, 1, 16, 54, 0, 54, 0, None),
        (2, 2, 0, 10, 0, 10, 0, 10),
    ],
    "fastest_milestones": [(2, 1, "B1", 50, 16, 9, 9, 1)],
    "substitute_impact": [(2, 2, 0, 2, "Sub", "A2", "Alpha", 1, 6, 0, 0, True)],
    "extract_change_log": [
        (1, 1, 0, 1, "unchanged", None),
        (1, 1, 0, 3, "corrected", "runs_batter,runs_total"),
        (1, 2, 0, 5, "late_ball", None),
        (3, 1, 0, 1, "new_match", None),
    ],
    "team_elo_ratings": [
        ("Alpha", date(2021, 1, 1), 1, 1516.0),
        ("Alpha", LAST_DAY, 1, approx(1530.5305)),
        ("Beta", date(2021, 1, 1), 1, 1484.0),
        ("Beta", LAST_DAY, 1, approx(1469.4695)),
    ],
    "stream_live_scores": [(1, 1, 5, 1, 2, 0, 3)],
    "stream_batting_scorecard": [
        (1, 1, "A1", 4, 2, 1, 0, 1, 200.0, None),
        (1, 1, "A3", 0, 1, 0, 0, 0, 0.0, None),
    ],
    "stream_feed_freshness": [
        (make_timestamp("10:00:00"), 3, 1, 0, 0, 5.0),
        (make_timestamp("11:00:00"), 1, 0, 0, 1, 3300.0),
    ],
    "stream_play_sessions": [
        (1, make_timestamp("10:00:00"), make_timestamp("10:10:00"), 3, 1, 1),
        (1, make_timestamp("10:20:01"), make_timestamp("10:20:01"), 1, 1, 1),
    ],
    "stream_review_match": [
        (1, 2, 1, None, None, "B1", None),
        (1, 3, 1, None, None, "B1", "lbw"),
        (2, None, 1, None, None, None, None),
    ],
    "stream_venue_scoring": [
        ("Green", make_timestamp("09:40:00"), 1, 4, 0),
        ("Green", make_timestamp("09:50:00"), 2, 4, 1),
        ("Green", make_timestamp("10:00:00"), 3, 5, 1),
        ("Green", make_timestamp("10:10:00"), 2, 1, 1),
        ("Green", make_timestamp("10:20:00"), 1, 1, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_full_result_matches_expected(result, name):
    assert collect_sorted_rows(result) == EXPECTED_FULL_RESULTS[name]


@pytest.mark.parametrize("name", ["season_leaders"])
def test_season_leaders_share_rank_on_ties_and_require_positive_total(result):
    assert collect_sorted_rows(
        result, "category", "position", "player_id", "total"
    ) == [
        ("runs", 1, "iB1", 55),
        ("runs", 2, "iA1", 18),
        ("runs", 3, "Sub", 6),
        ("sixes", 1, "iB1", 9),
        ("sixes", 2, "Sub", 1),
        ("sixes", 2, "iA1", 1),
        ("wickets", 1, "iB1", 1),
    ]


@pytest.mark.parametrize("name", ["player_team_history"])
def test_team_change_closes_current_history_record_and_opens_new_one(result):
    assert [
        row[2:] for row in collect_sorted_rows(result) if row[0] in ("iA1", "iA3")
    ] == [
        (1, "Alpha", FIRST_DAY, None, True, 2),
        (1, "Alpha", FIRST_DAY, LAST_DAY, False, 1),
        (2, "Beta", LAST_DAY, None, True, 1),
    ]


@pytest.mark.parametrize("name", ["sort_dimension"])
def test_dimension_members_are_sorted_by_name_then_id(result):
    members = collect_sorted_rows(result, "dimension", "position", "member_id")
    assert ("dim_dates", 30, "20210201") in members
    player_ids = [
        member_id for dimension, _, member_id in members if dimension == "dim_players"
    ]
    assert player_ids == "A1 iA1 A2 iA2 A3 iA3 B1 iB1 B2 iB2 B3 iB3 Sub".split()


@pytest.mark.parametrize("name", ["fact_drift_report"])
def test_drift_report_detects_correction_withdrawal_and_removed_fielder_id(result):
    assert collect_sorted_rows(result.drop(["delivery_key"])) == [
        (1, "stale", 1, 1, -4),
        (1, "stale", 1, 1, 0),
        *[(2, "orphaned", 1, 0, -6)] * 10,
        (2, "orphaned", 1, 0, -4),
    ]
