"""Deduplicated ball and match records, for jobs that must not double-count re-sent rows.

Conflicts between rows with the same key are resolved by taking each column's maximum non-null value.
"""

from pyspark.sql import DataFrame

from creaseline.functions.dates import safe_date
from creaseline.operators.reshape import (
    max_by_key,
    deduplicate_and_max_by_key,
    unpivot_groups,
)
from creaseline.sources.schemas import BALL_KEY

INNINGS_KEY = BALL_KEY[:2]
OVER_KEY = BALL_KEY[:3]


def ball_records(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ball key with the given source columns, excluding keys that contain nulls."""
    return max_by_key(raw, BALL_KEY, columns)


def match_records(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per match with the given source columns, adding ``match_date`` if ``dates_1`` is included."""
    matches = deduplicate_and_max_by_key(raw, ["match_id"], columns)
    return (
        matches.selectExpr("*", f"{safe_date('dates_1')} AS match_date")
        if "dates_1" in columns
        else matches
    )


def unpivot_match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, one per ``side``, with ``team`` and ``opponent`` columns."""
    column_groups = [("1", "team_1", "team_2"), ("2", "team_2", "team_1")]
    return unpivot_groups(
        matches, ["side", "team", "opponent"], column_groups, keep=matches.columns
    )
