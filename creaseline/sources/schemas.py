"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BALL_KEY = ("match_id", "innings", "over_number", "delivery_number")
SIDES = (1, 2)
SLOTS = range(1, 13)
DATE_COLUMNS = tuple(f"dates_{day}" for day in range(1, 7))
RUN_COLUMNS = ("runs_batter", "runs_extras", "runs_total")
EXTRAS_COLUMNS = (
    "extras_wides",
    "extras_noballs",
    "extras_byes",
    "extras_legbyes",
    "extras_penalty",
)
FIELDER_COLUMNS = ("wicket_fielder_1", "wicket_fielder_2")
REVIEW_COLUMNS = (
    "review_by",
    "review_umpire",
    "review_batter",
    "review_decision",
    "review_type",
)

# Maps each official's name column to their role. Ids are in ``<column>_id``.
OFFICIAL_ROLES = {
    "match_referees": "Referee",
    "reserve_umpires": "Reserve Umpire",
    "tv_umpires": "TV Umpire",
    "umpire_1": "Umpire",
    "umpire_2": "Umpire",
}


def roster_name_columns(side: int) -> list[str]:
    """Return the player name columns for one side's twelve roster slots."""
    return [f"team_{side}_player_{slot}" for slot in SLOTS]


def roster_id_columns(side: int) -> list[str]:
    """Return the player id columns for one side's twelve roster slots."""
    return [f"{name}_id" for name in roster_name_columns(side)]


ROSTER_COLUMNS = (
    *roster_name_columns(1),
    *roster_name_columns(2),
    *roster_id_columns(1),
    *roster_id_columns(2),
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_INSTANT = TimestampType()

# Delivery source columns in file order, as (grain, data type, column names).
_DELIVERY_COLUMNS = [
    ("match", _LONG, ["match_id"]),
    ("ball", _INT, ["innings", "over_number", "delivery_number"]),
    ("match", _TEXT, ["city", *DATE_COLUMNS, "event_name"]),
    ("match", _INT, ["match_number"]),
    ("match", _TEXT, ["event_stage", "gender", "match_type"]),
    ("match", _INT, ["match_type_number"]),
    ("match", _TEXT, ["season", "team_type", "venue", "team_1", "team_2"]),
    ("match", _TEXT, ["toss_winner", "toss_decision", "winner", "match_result"]),
    ("match", _INT, ["by_wickets", "by_runs"]),
    ("match", _TEXT, ["method"]),
    ("match", _INT, ["overs", "balls_per_over"]),
    ("ball", _TEXT, ["batter", "bowler", "non_striker"]),
    ("match", _TEXT, ["player_of_match"]),
    ("ball", _INT, RUN_COLUMNS),
    ("ball", _FLAG, ["powerplay", "super_over"]),
    ("ball", _TEXT, ["wicket_kind", "wicket_player_out", *FIELDER_COLUMNS]),
    ("ball", _INT, EXTRAS_COLUMNS),
    ("ball", _TEXT, REVIEW_COLUMNS),
    ("ball", _FLAG, ["review_umpires_call"]),
    ("ball", _INT, ["target_remaining", "balls_remaining"]),
    (
        "match",
        _TEXT,
        [
            *OFFICIAL_ROLES,
            *(f"{slot}_id" for slot in OFFICIAL_ROLES),
            "player_of_match_id",
        ],
    ),
    ("match", _TEXT, ROSTER_COLUMNS),
    (
        "ball",
        _TEXT,
        ["replacement_in", "replacement_out", "replacement_team", "replacement_reason"],
    ),
]

DELIVERIES_SCHEMA = StructType(
    [
        StructField(name, data_type)
        for _, data_type, names in _DELIVERY_COLUMNS
        for name in names
    ]
)
MATCH_LEVEL_COLUMNS = tuple(
    name for grain, _, names in _DELIVERY_COLUMNS if grain == "match" for name in names
)


def _build_schema(
    column_types: dict[str, DataType], *delivery_columns: str
) -> StructType:
    fields = [StructField(name, data_type) for name, data_type in column_types.items()]
    return StructType(fields + [DELIVERIES_SCHEMA[name] for name in delivery_columns])


WITHDRAWALS_SCHEMA = _build_schema(
    {"match_id": _LONG, "withdrawn_at": _INSTANT, "reason": _TEXT}
)
FILE_LINES_SCHEMA = _build_schema(
    {"line_id": _LONG, "file_name": _TEXT, "line_number": _INT, "line_text": _TEXT}
)
BALL_FEED_SCHEMA = _build_schema(
    {"message_id": _LONG, "received_at": _INSTANT, "bowled_at": _INSTANT},
    *BALL_KEY,
    "batter",
    "bowler",
    "non_striker",
    *RUN_COLUMNS,
    "extras_wides",
    "extras_noballs",
    "wicket_kind",
    "wicket_player_out",
)
REVIEW_FEED_SCHEMA = _build_schema(
    {"review_id": _LONG, "decided_at": _INSTANT},
    *BALL_KEY,
    *REVIEW_COLUMNS,
    "review_umpires_call",
)

INPUT_SCHEMAS = {
    "raw_deliveries": DELIVERIES_SCHEMA,
    "raw_deliveries_next": DELIVERIES_SCHEMA,
    "withdrawn_matches": WITHDRAWALS_SCHEMA,
    "delivery_file_lines": FILE_LINES_SCHEMA,
    "ball_feed": BALL_FEED_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
}
