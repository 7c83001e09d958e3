"""Bridge and history tables built from the source's repeating groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creaseline.functions.dates import date_key, safe_date
from creaseline.functions.expressions import named_exprs
from creaseline.models.records import match_records
from creaseline.operators.joins import never_broadcast
from creaseline.operators.ordering import scan_in_order
from creaseline.operators.reshape import (
    distinct_rows,
    filter_not_null,
    union_all,
    unpivot_groups,
)
from creaseline.sources.schemas import (
    DATE_COLUMNS,
    SIDES,
    SLOTS,
    roster_id_columns,
    roster_name_columns,
)


def unpivot_rosters(raw: DataFrame) -> DataFrame:
    """Return one row per match, side and populated roster slot, flagging whether the player batted or bowled.

    If a match has conflicting source rows, every version of a slot is retained.
    """
    deliveries = filter_not_null(raw, ["match_id"])
    entries = filter_not_null(
        union_all(_roster_entries(deliveries, side) for side in SIDES), ["player_id"]
    ).distinct()
    on_field = deliveries.selectExpr(
        "match_id", "explode(array(batter, non_striker, bowler)) AS player_name"
    )
    participants = never_broadcast(on_field.distinct().selectExpr("*", "true AS seen"))
    return entries.join(participants, ["match_id", "player_name"], "left").selectExpr(
        *entries.columns, "seen IS NOT NULL AS batted_or_bowled"
    )


def _roster_entries(raw: DataFrame, side: int) -> DataFrame:
    team_column = f"team_{side}"
    id_columns = roster_id_columns(side)
    name_columns = roster_name_columns(side)
    slots = [
        (str(side), str(slot), team_column, player_id, name)
        for slot, player_id, name in zip(SLOTS, id_columns, name_columns)
    ]
    rosters = distinct_rows(raw, ["match_id", team_column, *id_columns, *name_columns])
    return unpivot_groups(
        rosters,
        ["side", "slot", "team_name", "player_id", "player_name"],
        slots,
        ["match_id"],
    )


def team_sheets(raw: DataFrame) -> DataFrame:
    """Return the distinct (``match_id``, ``side``, ``player_id``) rows across all versions of each roster."""
    rosters = distinct_rows(
        filter_not_null(raw, ["match_id"]),
        ["match_id", *roster_id_columns(1), *roster_id_columns(2)],
    )
    slots = [
        (str(side), player_id)
        for side in SIDES
        for player_id in roster_id_columns(side)
    ]
    entries = unpivot_groups(rosters, ["side", "player_id"], slots, keep=["match_id"])
    return filter_not_null(entries, ["player_id"]).distinct()


def match_days(raw: DataFrame) -> DataFrame:
    """Unpivot the six date columns into one row per match and day of play, numbered in date order."""
    schedules = distinct_rows(
        filter_not_null(raw, ["match_id"]), ["match_id", *DATE_COLUMNS]
    )
    days = unpivot_groups(
        schedules,
        ["match_day"],
        [[safe_date(column)] for column in DATE_COLUMNS],
        ["match_id"],
    )
    return (
        filter_not_null(days, ["match_day"])
        .distinct()
        .select(
            "*",
            *named_exprs(
                date_key=date_key("match_day"),
                day_number="row_number() OVER (PARTITION BY match_id ORDER BY match_day)",
                days_in_match="int(count(*) OVER (PARTITION BY match_id))",
            ),
        )
    )


def player_team_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 team history per player and competition. Each spell is valid until the next begins."""
    matches = match_records(
        raw,
        "dates_1",
        "event_name",
        "team_1",
        "team_2",
        *roster_id_columns(1),
        *roster_id_columns(2),
    )
    slots = [
        (player_id, f"team_{side}")
        for side in SIDES
        for player_id in roster_id_columns(side)
    ]
    entries = unpivot_groups(
        matches,
        ["player_id", "team_name"],
        slots,
        keep=["event_name", "match_date", "match_id"],
    )
    appearances = filter_not_null(entries, ["player_id", "team_name", "match_date"])
    return _build_team_spells(appearances, career=["player_id", "event_name"])


def _build_team_spells(appearances: DataFrame, career: Sequence[str]) -> DataFrame:
    """Detect team changes per ``career`` key and derive each spell from the change that ends it.

    A sentinel row with a null team is appended for each key, so the last spell also ends with a change.
    """
    row_exprs = [
        ("false", "match_date", "match_id", "team_name"),
        ("true", "NULL", "NULL", "NULL"),
    ]
    sort_columns = ["is_closing", "match_date", "match_id", "team_name"]
    timeline = scan_in_order(
        unpivot_groups(appearances, sort_columns, row_exprs, keep=career).distinct(),
        career,
        sort_columns,
        totals={"appearance": "1"},
        previous={"former_team": "team_name"},
    )
    team_changes = scan_in_order(
        timeline.filter("former_team IS DISTINCT FROM team_name"),
        career,
        ["appearance"],
        totals={"change_number": "1"},
        previous={"valid_from": "match_date", "first_appearance": "appearance"},
    )
    return team_changes.filter("change_number > 1").selectExpr(
        *career,
        "int(change_number - 1) AS spell_number",
        "former_team AS team_name",
        "valid_from",
        "match_date AS valid_to",
        "is_closing AS is_current",
        "appearance - first_appearance AS matches",
    )
