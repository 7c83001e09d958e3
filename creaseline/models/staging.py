"""Staging layer: rename source columns, parse the match date and fill in default flag values."""

from pyspark.sql import DataFrame

from creaseline.functions.dates import safe_date
from creaseline.operators.reshape import project_rename
from creaseline.sources.schemas import BALL_KEY, DATE_COLUMNS, DELIVERIES_SCHEMA

# Maps source column names to warehouse column names, where they differ.
COLUMN_RENAMES = {
    "over_number": "over_in_innings",
    "delivery_number": "delivery_in_over",
    "dates_1": "match_date",
    "winner": "match_winner",
    "by_wickets": "won_by_wickets",
    "by_runs": "won_by_runs",
    "method": "result_method",
    "overs": "overs_limit",
    "powerplay": "is_powerplay",
    "super_over": "is_super_over",
    "review_umpires_call": "is_review_umpires_call",
}
STAGED_BALL_KEY = tuple(COLUMN_RENAMES.get(column, column) for column in BALL_KEY)

_CLEANING_EXPRESSIONS = {
    "dates_1": safe_date("dates_1"),
    "powerplay": "coalesce(powerplay, false)",
    "review_umpires_call": "coalesce(review_umpires_call, false)",
}

# Maps each staging column to its source expression.
STAGED_COLUMNS = {
    COLUMN_RENAMES.get(column, column): _CLEANING_EXPRESSIONS.get(column, column)
    for column in DELIVERIES_SCHEMA.names
    if column not in DATE_COLUMNS[1:]
}


def stage_deliveries(raw: DataFrame) -> DataFrame:
    """Project each source row to the 115 staging columns, keeping only the first match date (null if unparseable)."""
    return project_rename(raw, STAGED_COLUMNS)
