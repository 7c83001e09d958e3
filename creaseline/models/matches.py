"""The match dimension."""

from pyspark.sql import DataFrame

from creaseline.models.dimensions import EVENT_PARTS, TEAM_ROLES
from creaseline.models.lookups import (
    MATCH_DATE_KEY,
    event_lookup,
    team_role_lookup,
    venue_lookup,
)
from creaseline.operators.lookup import join_roles
from creaseline.operators.reshape import distinct_rows

# Maps each dimension column to its staging column. Person IDs are passed through without validation.
_PERSON_ID_COLUMNS = {
    "player_of_match_id": "player_of_match_id",
    "umpire_1_id": "umpire_1_id",
    "umpire_2_id": "umpire_2_id",
    "tv_umpire_id": "tv_umpires_id",
    "match_referee_id": "match_referees_id",
    "reserve_umpire_id": "reserve_umpires_id",
}
_SCHEDULE_COLUMNS = ("match_number", "event_stage", "match_type_number")
_OUTCOME_COLUMNS = (
    "toss_decision",
    "match_result",
    "won_by_runs",
    "won_by_wickets",
    "result_method",
)


def extract_match_headers(staged: DataFrame) -> DataFrame:
    """Deduplicate match-level attributes to one row per match, or one per version if its rows conflict.

    The date, event, team and venue dimensions can be built from this smaller DataFrame instead of staging.
    """
    lookup_columns = ["match_date", "venue", "city", *EVENT_PARTS, *TEAM_ROLES.values()]
    return distinct_rows(
        staged,
        [
            "match_id",
            *lookup_columns,
            *_PERSON_ID_COLUMNS.values(),
            *_SCHEDULE_COLUMNS,
            *_OUTCOME_COLUMNS,
        ],
    )


def dim_matches(
    headers: DataFrame, events: DataFrame, venues: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the match dimension from the output of :func:`extract_match_headers`.

    The date, event, venue and four team roles are replaced with foreign keys.
    """
    joined = join_roles(
        headers, event_lookup(events), venue_lookup(venues), team_role_lookup(teams)
    )
    return joined.selectExpr(
        "match_id",
        "event_id",
        f"{MATCH_DATE_KEY} AS match_date_key",
        "venue_id",
        *TEAM_ROLES,
        *(
            f"{source_column} AS {alias}"
            for alias, source_column in _PERSON_ID_COLUMNS.items()
        ),
        *_SCHEDULE_COLUMNS,
        *_OUTCOME_COLUMNS,
    )
