"""Generate a small test dataset covering edge cases and data quality problems.

All data is synthetic, including the deliberately corrupted dates, numbers and CSV lines.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

from creaseline.sources.schemas import (
    BALL_KEY,
    DELIVERIES_SCHEMA,
    EXTRAS_COLUMNS,
    INPUT_SCHEMAS,
    MATCH_LEVEL_COLUMNS,
    OFFICIAL_ROLES,
)
from tests.builders import build_roster, write_parquet

MAX_INT32 = 2**31 - 1

# Includes names that differ only by case, accents or one letter, sort differently in UTF-16, or have no letters.
PLAYER_NAMES = [
    *[
        "A Bell",
        "a bell",
        "A. Bell",
        "A Ball",
        "A Bel",
        "AB Bell",
        "R\u00e9my",
        "Re\u0301my",
        "Remy",
        "O'Dea",
    ],
    *[
        "\uff21 Wide",
        "\U0001d400 Bold",
        "",
        "42",
        "C Dunn",
        "D Eyre",
        "E Ford",
        "F Gale",
        "G Holt",
        "H Ives",
    ],
    *["J King", "K Lowe", "L Moss", "M Nash"],
]
# Each adjacent pair produces the same string when joined with '-', causing a surrogate key collision.
VENUES = [
    ("a-b", "c"),
    ("a", "b-c"),
    ("Oval", None),
    ("Oval", "_dbt_utils_surrogate_key_null_"),
    ("Park", None),
]
EVENT_SEASONS = [
    ("Cup-A", "1"),
    ("Cup", "A-1"),
    ("League", "2021"),
    ("League", "2021"),
    ("League", None),
    (None, "2021"),
]
DATES = [
    "2020-02-29",
    "2021-01-03",
    "2021-01-03",
    "2021-12-31",
    "2022-01-01",
    "2023-03-05",
    "2021-01-09",
]
BAD_DATES = ["2021", "2021-4-9", "2021-04-09 ", "2021-02-30", "0000-01-01", "", None]
WICKET_KINDS = [
    "caught",
    "bowled",
    "run out",
    "Run Out",
    "",
    "stumped",
    "caught and bowled",
    "retired hurt",
]
BALL_LEVEL_COLUMNS = [
    name for name in DELIVERIES_SCHEMA.names if name not in MATCH_LEVEL_COLUMNS
]


def write_tables(data_dir: Path) -> None:
    """Write all six input tables to ``data_dir`` as Parquet."""
    for name, rows in generate_tables().items():
        write_parquet(data_dir / f"{name}.parquet", rows, INPUT_SCHEMAS[name])


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six input tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    base_rows = [
        row for match_id in range(18) for row in _generate_match(match_id, rng)
    ]
    source_rows = _corrupt_rows(
        [row for row in base_rows if rng.random() > 0.03 and row["over_number"] != 2],
        rng,
    )
    source_rows += [base_rows[0]] * (len(source_rows) // 2)
    rng.shuffle(source_rows)
    corrections = [
        row
        | rng.choice(
            [{}, {"runs_batter": 3}, {"bowler": "New Name"}, {"dates_1": "2023-03-05"}]
        )
        for row in rng.sample([row for row in base_rows if row["match_id"] < 6], 30)
    ]
    # Match 20 gives existing names a lower ID and an existing ID a new spelling, which also affects older matches.
    new_match_rows = [
        row | build_roster(1, [("00", "C Dunn"), ("17", "F Gayle")])
        for row in _generate_match(20, rng)
    ]
    ball_feed = _generate_ball_feed(
        [row for row in base_rows + new_match_rows if row["match_id"] in (0, 4, 5, 20)],
        rng,
    )
    first_withdrawn_at = datetime(2024, 1, 1, tzinfo=UTC)
    return {
        "raw_deliveries": source_rows,
        "raw_deliveries_next": _corrupt_rows(
            corrections
            + new_match_rows
            + _generate_match(19, rng)
            + _generate_match(21, rng),
            rng,
        ),
        "withdrawn_matches": [
            {
                "match_id": match_id,
                "withdrawn_at": first_withdrawn_at + timedelta(days=day),
                "reason": reason,
            }
            for day, (match_id, reason) in enumerate(
                [(3, "error"), (3, None), (21, "void"), (99, None)]
            )
        ],
        "delivery_file_lines": _generate_file_lines(source_rows[:40]),
        "ball_feed": ball_feed,
        "review_feed": _generate_review_feed(ball_feed, rng),
    }


def _generate_match(match_id: int, rng: random.Random) -> list[dict]:
    squads = [rng.sample(range(start, start + 14), 5) for start in (0, 10)]
    teams = rng.sample(["Ants", "Bees", "Cats-x", "ants"], 2)
    match_fields = {
        "match_id": match_id,
        "dates_1": (
            DATES[match_id % len(DATES)] if match_id % 9 != 8 else rng.choice(BAD_DATES)
        ),
        "dates_2": rng.choice(BAD_DATES),
        "dates_4": rng.choice([*DATES, None]),
        **dict(zip(["venue", "city"], VENUES[match_id % len(VENUES)])),
        **dict(
            zip(["event_name", "season"], EVENT_SEASONS[match_id % len(EVENT_SEASONS)])
        ),
        **dict(zip(["team_1", "team_2"], teams)),
        "team_type": "club",
        "match_type": "T20",
        "overs": 5,
        "balls_per_over": 4 if match_id < 12 else rng.choice([0, None, 6]),
        "event_stage": "Final" if match_id == 7 else None,
        "toss_winner": rng.choice([*teams, None]),
        "winner": rng.choice([*teams, *teams, *teams, None, "Outsiders"]),
        "match_result": rng.choice([None, "tie"]),
        "by_runs": rng.randrange(30),
        "player_of_match": PLAYER_NAMES[squads[0][0]],
        "player_of_match_id": f"{squads[0][0]:02d}",
    }
    for role in OFFICIAL_ROLES:
        official = rng.randrange(4)
        match_fields |= {
            role: rng.choice([f"U{official}", f"U{official}", None]),
            f"{role}_id": f"u{official}",
        }
    for team_number, squad in enumerate(squads, 1):
        player_ids = [
            rng.choices([f"{player:02d}", f"{player + 1:02d}", None], [30, 1, 1])[0]
            for player in squad
        ]
        match_fields |= build_roster(
            team_number,
            zip(
                player_ids,
                (
                    PLAYER_NAMES[player] if rng.random() > 0.03 else None
                    for player in squad
                ),
            ),
        )
    match_fields |= {
        10: {
            "team_1": "Cats",
            "team_2": "Dogs",
            "winner": "Dogs",
            "team_type": "x-club",
        },
        11: {"team_2": match_fields["team_1"]},
        12: {"team_1": None, "overs": None},
        13: build_roster(1, [(f"far{i}", f"Far {'xyzzy'[:i]}") for i in range(5)]),
    }.get(match_id, {})
    lineups = [[PLAYER_NAMES[player] for player in squad] for squad in squads]
    return [
        match_fields | {"innings": innings} | ball
        for innings in (
            [1, 2, 3, 4] if match_id % 6 == 0 else [2] if match_id == 14 else [1, 2]
        )
        for ball in _generate_innings(
            lineups[1 - innings % 2],
            lineups[innings % 2],
            5 if innings < 3 else 1,
            match_fields,
            rng,
        )
    ]


def _generate_innings(
    batters: list[str],
    bowlers: list[str],
    overs: int,
    match_fields: dict,
    rng: random.Random,
) -> list[dict]:
    balls = []
    for over, bowler in zip(range(overs), cycle(rng.choices(bowlers, k=3))):
        force_zero_batter_runs = rng.random() < 0.15
        for delivery_number in range(1, 6):
            batter, non_striker = rng.choice(
                [batters[:2], batters[:2], rng.sample(batters, 2)]
            )
            runs = (
                0
                if force_zero_batter_runs
                else rng.choice([-1, 0, 0, 1, 2, 4, 4, 6, 6, 6, 30])
            )
            extras = (
                {rng.choice(EXTRAS_COLUMNS): rng.choice([0, 1, 4])}
                if rng.random() < 0.15
                else {}
            )
            ball = {
                "over_number": over,
                "delivery_number": delivery_number,
                "batter": batter,
                "non_striker": non_striker,
            }
            ball |= {
                "bowler": bowler,
                "powerplay": rng.choice([over == 0, None]),
                "runs_batter": runs,
                **extras,
            }
            ball |= {
                "runs_extras": sum(extras.values()),
                "runs_total": runs + sum(extras.values()),
            }
            ball |= {
                "target_remaining": 60 - 3 * len(balls),
                "balls_remaining": 5 * overs - len(balls),
            }
            if rng.random() < 0.3:
                ball |= {
                    "wicket_kind": rng.choice(WICKET_KINDS),
                    "wicket_player_out": rng.choice(batters[:3]),
                }
                ball |= {
                    f"wicket_fielder_{i}": rng.choice([*bowlers[:2], "Sub", None])
                    for i in (1, 2)
                }
            if rng.random() < 0.08:
                ball |= {
                    "review_umpire": match_fields["umpire_1"],
                    "review_decision": rng.choice(["upheld", None]),
                }
                ball |= {
                    "review_by": match_fields["team_2"],
                    "review_umpires_call": [True, False, None][delivery_number % 3],
                }
            if rng.random() < 0.03:
                ball |= {
                    "replacement_in": rng.choice([batter, bowler]),
                    "replacement_team": match_fields["team_1"],
                }
            balls.append(ball)
    return balls


def _corrupt_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows with random nulls, duplicates, conflicting versions and boundary values injected."""
    rows_with_nulls = [
        row | {column: None for column in BALL_LEVEL_COLUMNS if rng.random() < 0.02}
        for row in rows
    ]
    overrides = [
        *[
            {},
            {"runs_batter": 5, "runs_total": 5},
            {"batter": "Zed"},
            {"wicket_kind": "run out"},
        ]
        * 3,
        *[
            {"match_id": None},
            {"match_id": None, "innings": None},
            {"match_id": -1},
            {"innings": 0},
        ],
        *[
            {"toss_decision": "bat"},
            {"venue": "Zoo"},
            {"dates_1": "2021-06-01"},
            {"team_2_player_1_id": "other"},
        ],
        *[
            {"over_number": MAX_INT32},
            {"over_number": -MAX_INT32},
            {"delivery_number": MAX_INT32},
        ],
        {
            "delivery_number": 0,
            "runs_extras": MAX_INT32,
            "extras_wides": MAX_INT32,
            "extras_noballs": 1,
        },
    ]
    return rows_with_nulls + [rng.choice(rows) | override for override in overrides]


def _generate_ball_feed(balls: list[dict], rng: random.Random) -> list[dict]:
    event_time = datetime(2023, 3, 5, 22, tzinfo=UTC)
    messages = []
    for ball in balls:
        event_time += timedelta(
            seconds=rng.choice([0, 20, 20, 40, 40, 600, 600.000001, 3000])
        )
        delay = timedelta(
            seconds=rng.choice([-2, 1.5, 60, 60.000001, 3600, 3600.000001, 200000])
        )
        message = ball | {
            "match_id": ball["match_id"] * 1000 % 4995,
            "bowled_at": event_time,
            "received_at": event_time + delay,
        }
        null_overrides = {
            column: None
            for column in ["bowled_at", "batter", *BALL_KEY]
            if rng.random() < 0.02
        }
        messages.append(message | null_overrides)
        if rng.random() < 0.25:
            backdated_time = event_time - timedelta(hours=1)
            correction = rng.choice(
                [{"batter": "Zed"}, {"runs_total": None}, {"bowled_at": backdated_time}]
            )
            correction_received_at = message["received_at"] + timedelta(
                seconds=rng.choice([0, 30])
            )
            messages.append(
                message | correction | {"received_at": correction_received_at}
            )
    messages_with_ids = [
        message | {"message_id": message_id}
        for message_id, message in enumerate(messages)
    ]
    return messages_with_ids + rng.sample(messages_with_ids, 20)


def _generate_review_feed(messages: list[dict], rng: random.Random) -> list[dict]:
    reviews = []
    for review_id, message in enumerate(rng.sample(messages, 60)):
        decision_delay = timedelta(
            seconds=rng.choice([-0.000001, 0, 100, 300, 300.000001])
        )
        decided_at = message["bowled_at"] and message["bowled_at"] + decision_delay
        reviews.append(
            message
            | {"review_id": review_id, "decided_at": decided_at, "review_by": "Ants"}
        )
    return reviews + reviews[:3]


def _generate_file_lines(rows: list[dict]) -> list[dict]:
    def to_csv_line(row: dict) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            row.get(name) for name in DELIVERIES_SCHEMA.names
        )
        return buffer.getvalue()

    valid_lines = [
        to_csv_line(row)
        for row in [
            *rows,
            rows[0] | {"event_stage": 'a "quoted", long\\ note ', "city": " x"},
        ]
    ]
    type_mismatch_row = rows[0] | {
        "innings": "first",
        "over_number": "3.5",
        "powerplay": "yes",
    }
    malformed_lines = [
        "",
        valid_lines[0][:50],
        valid_lines[0] + ",",
        to_csv_line(type_mismatch_row),
    ]
    return [
        {
            "line_id": line_number,
            "file_name": "export.csv",
            "line_number": line_number,
            "line_text": text,
        }
        for line_number, text in enumerate(
            [",".join(DELIVERIES_SCHEMA.names), *valid_lines, *malformed_lines], 1
        )
    ]
