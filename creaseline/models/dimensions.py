"""Dimensions built directly from staging.

Text is never trimmed or case-folded, so each spelling is a separate dimension member.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from creaseline.functions.dates import date_key, date_parts, day_name, month_name
from creaseline.functions.expressions import (
    quote_identifiers,
    string_literal,
    named_exprs,
)
from creaseline.functions.keys import surrogate_key
from creaseline.operators.reshape import (
    date_spine,
    distinct_rows,
    filter_not_null,
    project_rename,
    unpivot_groups,
)
from creaseline.session import run_concurrently
from creaseline.sources.schemas import (
    OFFICIAL_ROLES,
    ROSTER_COLUMNS,
    SIDES,
    roster_id_columns,
    roster_name_columns,
)

# Natural key of a competition edition, in the order hashed by its surrogate key.
EVENT_PARTS = (
    "event_name",
    "season",
    "match_type",
    "gender",
    "overs_limit",
    "team_type",
    "balls_per_over",
)

# Maps each team id column in the match dimension to its staged team name column.
TEAM_ROLES = {
    "team1_id": "team_1",
    "team2_id": "team_2",
    "toss_winner_team_id": "toss_winner",
    "winner_team_id": "match_winner",
}
ON_FIELD_ROLES = ("batter", "bowler", "non_striker", "wicket_player_out")
PLAYER_SOURCE_COLUMNS = (
    *ROSTER_COLUMNS,
    "player_of_match_id",
    "player_of_match",
    *ON_FIELD_ROLES,
)
PLAYER_COLUMNS = ("player_id", "player_name")
CALENDAR_COLUMNS = {
    "date_key": date_key("full_date"),
    "full_date": "full_date",
    **date_parts("full_date"),
    "day_name": day_name("full_date"),
    "month_name": month_name("full_date"),
}


@dataclass(frozen=True)
class Dimensions:
    """The dimensions used for lookups by downstream models."""

    events: DataFrame
    venues: DataFrame
    teams: DataFrame
    players: DataFrame

    def map(self, func: Callable[[str, DataFrame], DataFrame]) -> "Dimensions":
        """Apply ``func(name, df)`` to all four dimensions concurrently and return the results."""
        jobs = (partial(func, name, df) for name, df in vars(self).items())
        return Dimensions(*run_concurrently(self.events.sparkSession, *jobs))

    def union(self, other: "Dimensions") -> "Dimensions":
        """Union each dimension with its counterpart in ``other`` and deduplicate."""
        return self.map(
            lambda name, df: df.unionByName(getattr(other, name)).distinct()
        )


def dim_dates(df: DataFrame, date_column: str = "match_date") -> DataFrame:
    """Return one row per day from the first match date to the last, with calendar attributes."""
    return project_rename(date_spine(df, date_column), CALENDAR_COLUMNS)


def dim_events(staged: DataFrame) -> DataFrame:
    """Return one row per competition edition. Rows with null attributes are retained and still get a key."""
    return distinct_rows(staged, EVENT_PARTS).selectExpr(
        f"{surrogate_key(*EVENT_PARTS)} AS event_id", "*"
    )


def union_team_names(staged: DataFrame) -> DataFrame:
    """Return the distinct team names and types across both sides, the toss winner and the match winner."""
    fixtures = distinct_rows(staged, [*TEAM_ROLES.values(), "team_type"])
    teams = unpivot_groups(
        fixtures,
        ["team_name", "team_type"],
        [(name, "team_type") for name in TEAM_ROLES.values()],
    )
    return filter_not_null(teams, ["team_name"]).distinct()


def dim_teams(staged: DataFrame) -> DataFrame:
    """Return one row per team name and type."""
    return union_team_names(staged).selectExpr(
        f"{surrogate_key('team_name', 'team_type')} AS team_id", "*"
    )


def dim_venues(staged: DataFrame) -> DataFrame:
    """Return one row per venue and city. Venues whose city is always null are excluded."""
    key_columns = ["venue", "city"]
    venues = distinct_rows(filter_not_null(staged, key_columns), key_columns)
    return venues.selectExpr(
        f"{surrogate_key(*key_columns)} AS venue_id", "venue AS venue_name", "city"
    )


def union_player_sources(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the players from each ``source`` along with the ``keep`` columns. The result may contain duplicates.

    The sources are the two rosters, the player-of-the-match award and the on-field roles. The first three are
    constant within a match, so each is deduplicated as an array before being exploded. On-field players have
    only a name, which is also used as their id. Fielders are excluded.
    """
    source_columns = {
        f"team_{side}": (roster_id_columns(side), roster_name_columns(side))
        for side in SIDES
    }
    source_columns["award"] = (["player_of_match_id"], ["player_of_match"])
    groups = [
        (
            string_literal(source),
            *(f"array({quote_identifiers(columns)})" for columns in column_lists),
        )
        for source, column_lists in source_columns.items()
    ]
    registered = (
        unpivot_groups(staged, ["source", *PLAYER_COLUMNS], groups, keep)
        .distinct()
        .selectExpr(
            *keep, "source", f"inline(arrays_zip({quote_identifiers(PLAYER_COLUMNS)}))"
        )
    )
    on_field = (
        staged.selectExpr(
            *keep, f"explode(array({quote_identifiers(ON_FIELD_ROLES)})) AS name"
        )
        .distinct()
        .selectExpr(
            *keep,
            "'field' AS source",
            *(f"name AS {column}" for column in PLAYER_COLUMNS),
        )
    )
    return filter_not_null(registered.unionByName(on_field), ["player_id"])


def dim_players(staged: DataFrame) -> DataFrame:
    """Return one row per player id and name.

    Neither column is unique: most players appear both with their roster id and with their name as the id.
    """
    return distinct_rows(union_player_sources(staged), PLAYER_COLUMNS)


def player_name_resolution(players: DataFrame) -> DataFrame:
    """Resolve each name to its smallest registered id, falling back to the name itself.

    This merges players who share a name; ``is_ambiguous`` flags those names.
    """
    is_registered = "player_id != player_name"
    return (
        filter_not_null(players, ["player_name"])
        .groupBy("player_name")
        .agg(
            *named_exprs(
                player_id=f"coalesce(min(if({is_registered}, player_id, NULL)), player_name)",
                registered_ids=f"count_if({is_registered})",
                is_ambiguous=f"count_if({is_registered}) > 1",
            )
        )
    )


def unpivot_officials(staged: DataFrame) -> DataFrame:
    """Return one row per populated official slot for each version of a match's panel."""
    panels = distinct_rows(
        staged,
        ["match_id", *OFFICIAL_ROLES, *(f"{slot}_id" for slot in OFFICIAL_ROLES)],
    )
    slots = [
        (f"{slot}_id", slot, string_literal(role))
        for slot, role in OFFICIAL_ROLES.items()
    ]
    appointments = unpivot_groups(
        panels,
        ["official_id", "official_name", "official_role"],
        slots,
        keep=["match_id"],
    )
    return filter_not_null(appointments, ["official_id"])


def dim_officials(staged: DataFrame) -> DataFrame:
    """Return one row per official id, name and role."""
    return unpivot_officials(staged).drop("match_id").distinct()
