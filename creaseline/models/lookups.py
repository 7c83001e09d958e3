"""Dimension key lookups for staged rows."""

from typing import Literal

from pyspark.sql import DataFrame

from creaseline.functions.cricket import by_innings
from creaseline.functions.dates import date_key
from creaseline.functions.keys import concat_key_parts
from creaseline.models.dimensions import EVENT_PARTS, TEAM_ROLES, player_name_resolution
from creaseline.operators.lookup import Lookup

Resolution = Literal["unique", "all"]

# The date dimension covers every match date, so the date key can be derived without a join.
MATCH_DATE_KEY = date_key("match_date")

# Maps each player id column in the fact table to its staged player name column.
PLAYER_ROLES = {
    "batter_id": "batter",
    "bowler_id": "bowler",
    "non_striker_id": "non_striker",
    "wicket_player_out_id": "wicket_player_out",
    "wicket_fielder1_id": "wicket_fielder_1",
    "wicket_fielder2_id": "wicket_fielder_2",
}


def event_lookup(events: DataFrame) -> Lookup:
    """Build the lookup for ``event_id``."""
    join_key = concat_key_parts(*EVENT_PARTS)
    return Lookup(
        _select_key_and_id(events, join_key, "event_id"), {"event_id": join_key}
    )


def venue_lookup(venues: DataFrame) -> Lookup:
    """Build the lookup for ``venue_id``, which is null for a venue without a city."""
    members = _select_key_and_id(
        venues, concat_key_parts("venue_name", "city"), "venue_id"
    )
    return Lookup(members, {"venue_id": concat_key_parts("venue", "city")})


def team_role_lookup(teams: DataFrame) -> Lookup:
    """Build the lookup for the team ids of both sides, the toss winner and the match winner."""
    return Lookup(
        _team_members(teams),
        {role: _team_key(name_column) for role, name_column in TEAM_ROLES.items()},
    )


def innings_team_lookup(teams: DataFrame) -> Lookup:
    """Build the lookup for batting and bowling team ids. Assumes team 1 bats first; both are null in super overs."""
    team1_key = _team_key("team_1")
    team2_key = _team_key("team_2")
    roles = {
        "batting_team_id": by_innings(team1_key, team2_key),
        "bowling_team_id": by_innings(team2_key, team1_key),
    }
    return Lookup(_team_members(teams), roles)


def player_lookup(players: DataFrame, resolution: Resolution = "unique") -> Lookup:
    """Build the lookup for a delivery's six player ids, matching on exact name.

    ``"unique"`` resolves each name to one id. ``"all"`` returns every id for the name, which fans a typical
    delivery out to eight rows; it is only intended for comparison with a warehouse built that way.
    """
    if resolution not in ("unique", "all"):
        raise ValueError(f"resolution must be 'unique' or 'all', not {resolution!r}")
    candidates = player_name_resolution(players) if resolution == "unique" else players
    return Lookup(
        _select_key_and_id(candidates, "player_name", "player_id"), PLAYER_ROLES
    )


def _team_key(name_column: str) -> str:
    return concat_key_parts(name_column, "team_type")


def _team_members(teams: DataFrame) -> DataFrame:
    return _select_key_and_id(teams, _team_key("team_name"), "team_id")


def _select_key_and_id(
    dimension: DataFrame, join_key: str, id_column: str
) -> DataFrame:
    return dimension.selectExpr(f"{join_key} AS key", f"{id_column} AS id")
