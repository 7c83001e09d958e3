"""A synthetic dataset of two matches and four messages, small enough to calculate expected results by hand."""

from datetime import datetime
from pathlib import Path

from creaseline.sources.schemas import INPUT_SCHEMAS
from tests.builders import ball, build_roster, build_short_match, wicket, write_parquet


def make_timestamp(time: str) -> datetime:
    return datetime.fromisoformat(f"2021-01-03T{time}Z")


def _build_return_match() -> list[dict]:
    """Build match 2: A3 has moved to Beta, who hit nine sixes late in their innings, but Alpha are the recorded winners."""
    match_attrs = {
        name: build_short_match()[0][name]
        for name in ("event_name", "season", "venue", "city", "team_type", "overs")
    }
    match_attrs |= {
        "match_id": 2,
        "dates_1": "2021-02-01",
        "team_1": "Beta",
        "team_2": "Alpha",
        "balls_per_over": 6,
    }
    match_attrs |= {"toss_winner": "Alpha", "winner": "Alpha", "by_wickets": 10}
    match_attrs |= build_roster(1, [("iB1", "B1"), ("iA3", "A3")]) | build_roster(
        2, [("iA1", "A1")]
    )
    substitution = {
        "replacement_in": "Sub",
        "replacement_out": "A2",
        "replacement_team": "Alpha",
    }
    deliveries = [
        *(ball(1, number, "B1 A3 A1", 6, over_number=16) for number in range(1, 10)),
        ball(2, 1, "A1 A2 B1", 4, powerplay=True),
        ball(2, 2, "Sub A1 B1", 6, powerplay=True, **substitution),
    ]
    return [match_attrs | delivery for delivery in deliveries]


def _build_message(
    message_id: int, bowled_time: str, received_time: str, payload: dict
) -> dict:
    return payload | {
        "message_id": message_id,
        "match_id": 1,
        "bowled_at": make_timestamp(bowled_time),
        "received_at": make_timestamp(received_time),
    }


def _build_review(review_id: int, delivery_number: int, decided_time: str) -> dict:
    key = {
        "match_id": 1,
        "innings": 1,
        "over_number": 0,
        "delivery_number": delivery_number,
    }
    return key | {"review_id": review_id, "decided_at": make_timestamp(decided_time)}


def write_tables(output_dir: Path) -> None:
    first_match = build_short_match(toss_winner="Beta", by_runs=18)
    tables = {
        "raw_deliveries": first_match + _build_return_match(),
        # An unchanged duplicate, a six corrected to a two, a late-arriving delivery and a new match.
        "raw_deliveries_next": [
            first_match[0],
            first_match[2] | {"runs_batter": 2, "runs_total": 2},
            first_match[7] | {"delivery_number": 5},
            first_match[0] | {"match_id": 3},
        ],
        "withdrawn_matches": [
            {"match_id": 2, "withdrawn_at": make_timestamp("12:00:00")}
        ],
        # A duplicated message for a four, a six later corrected to another batter's wicket, and a wide.
        "ball_feed": [
            *[_build_message(1, "10:00:00", "10:00:05", ball(1, 1, "A1 A2 B1", 4))] * 2,
            _build_message(2, "10:10:00", "10:10:02", ball(1, 2, "A2 A1 B1", 6)),
            _build_message(
                3,
                "10:10:00",
                "11:05:00",
                ball(1, 2, "A1 A2 B1", 0, **wicket("lbw", "A1")),
            ),
            _build_message(
                4, "10:20:01", "10:20:02", ball(1, 3, "A3 A2 B1", 0, extras_wides=1)
            ),
        ],
        "review_feed": [
            _build_review(1, 2, "10:15:00"),
            _build_review(2, 1, "10:05:01"),
        ],
    }
    for table, schema in INPUT_SCHEMAS.items():
        write_parquet(output_dir / f"{table}.parquet", tables.get(table, []), schema)
