"""The deliveries fact table."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_WICKET
from creaseline.functions.keys import surrogate_key
from creaseline.models.dimensions import Dimensions
from creaseline.models.lookups import (
    MATCH_DATE_KEY,
    PLAYER_ROLES,
    Resolution,
    event_lookup,
    innings_team_lookup,
    player_lookup,
    venue_lookup,
)
from creaseline.models.staging import STAGED_BALL_KEY
from creaseline.operators.lookup import Lookup, attach_ids
from creaseline.sources.schemas import EXTRAS_COLUMNS, REVIEW_COLUMNS, RUN_COLUMNS

# Concatenating integers with '-' is unambiguous, so two rows share a delivery key if and only if
# all four key columns match, including nulls. Loads therefore compare the four small integers
# instead of reading the hash.
DELIVERY_KEY = surrogate_key(*STAGED_BALL_KEY)

_DERIVED_KEYS = [
    f"{DELIVERY_KEY} AS delivery_key",
    f"{MATCH_DATE_KEY} AS match_date_key",
]
_CONTEXT_KEYS = [
    "event_id",
    "match_date_key",
    "venue_id",
    "batting_team_id",
    "bowling_team_id",
]
_MEASURES = [*RUN_COLUMNS, *EXTRAS_COLUMNS, "target_remaining", "balls_remaining"]
_FLAGS = [
    "is_powerplay",
    f"{IS_WICKET} AS is_wicket",
    "is_super_over",
    "is_review_umpires_call",
]


def fct_deliveries(
    staged: DataFrame, dimensions: Dimensions, resolution: Resolution = "unique"
) -> DataFrame:
    """Build the fact table with keys, measures, flags and review columns, retaining duplicates and null keys."""
    lookups = _context_lookups(dimensions.events, dimensions.venues, dimensions.teams)
    # Spark defers evaluating an expression until it is used, so it is recomputed for each row after a join fan-out.
    # A generator forces a single evaluation, but also runs for queries that do not need the result.
    generated_keys = [
        f"stack(1, {DELIVERY_KEY}, {MATCH_DATE_KEY}) AS (delivery_key, match_date_key)"
    ]
    deliveries = staged.selectExpr(
        "*", *(generated_keys if resolution == "all" else _DERIVED_KEYS)
    )
    return _with_dimension_keys(
        deliveries,
        [*lookups, player_lookup(dimensions.players, resolution)],
        list(PLAYER_ROLES),
    )


def fact_without_players(
    staged: DataFrame, events: DataFrame, venues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the fact table without the six player ids, which avoids reading the rosters."""
    return _with_dimension_keys(
        staged.selectExpr("*", *_DERIVED_KEYS),
        _context_lookups(events, venues, teams),
        [],
    )


def _context_lookups(
    events: DataFrame, venues: DataFrame, teams: DataFrame
) -> list[Lookup]:
    return [event_lookup(events), venue_lookup(venues), innings_team_lookup(teams)]


def _with_dimension_keys(
    deliveries: DataFrame, lookups: list[Lookup], player_id_columns: list[str]
) -> DataFrame:
    return attach_ids(deliveries, lookups, locality="match_id").selectExpr(
        "delivery_key",
        "match_id",
        *_CONTEXT_KEYS,
        *player_id_columns,
        *STAGED_BALL_KEY[1:],
        *_MEASURES,
        *_FLAGS,
        "wicket_kind",
        *REVIEW_COLUMNS,
    )
