"""Publishes the twelve models to a catalog database for SQL-only consumers.

Each model is a persistent view. Views are replaced atomically and resolved on every query, so no session sees
partial writes or stale data.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import SparkSession

from creaseline.functions.dates import date_of_key
from creaseline.functions.expressions import string_literal, quote_identifier
from creaseline.models.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from creaseline.models.dimensions import CALENDAR_COLUMNS
from creaseline.models.scorecards import (
    BATTING_METRICS,
    BATTING_TOTALS,
    BOWLING_METRICS,
    BOWLING_TOTALS,
)
from creaseline.models.staging import STAGED_COLUMNS


def publish_model(spark: SparkSession, database: str, model: str, query: str) -> None:
    """Create or replace the model's view, with view and column comments."""
    column_defs = (
        (
            f"{quote_identifier(name)} COMMENT {string_literal(COLUMN_DESCRIPTIONS[name])}"
            if name in COLUMN_DESCRIPTIONS
            else quote_identifier(name)
        )
        for name in spark.sql(query).columns
    )
    view_clauses = f"({', '.join(column_defs)}) COMMENT {string_literal(MODEL_DESCRIPTIONS[model])}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{model} {view_clauses} AS {query}")


def build_view_queries(
    database: str, source_query: str, broadcast_matches: bool, broadcast_players: bool
) -> dict[str, str]:
    """Build the SQL for the four non-materialized models, which read the source and the database's other models.

    ``broadcast_matches`` and ``broadcast_players`` indicate which scorecard lookups are small enough to broadcast.
    """
    scorecard_query = partial(
        _build_scorecard_query,
        database,
        *(
            "BROADCAST" if broadcast else "MERGE"
            for broadcast in (broadcast_matches, broadcast_players)
        ),
    )
    date_expr = date_of_key("match_date_key")
    date_spine_query = f"SELECT explode(sequence(min({date_expr}), max({date_expr}))) AS full_date FROM {database}.dim_matches"
    return {
        "stage_deliveries": f"SELECT {_select_list(STAGED_COLUMNS)} FROM ({source_query})",
        "dim_dates": f"SELECT {_select_list(CALENDAR_COLUMNS)} FROM ({date_spine_query})",
        "batting_scorecard": scorecard_query(
            "batting_team_id", "batter", BATTING_TOTALS, BATTING_METRICS
        ),
        "bowling_scorecard": scorecard_query(
            "bowling_team_id", "bowler", BOWLING_TOTALS, BOWLING_METRICS
        ),
    }


def _build_scorecard_query(
    database: str,
    match_join: str,
    player_join: str,
    team: str,
    role: str,
    totals: Mapping[str, str],
    figures: Mapping[str, str],
) -> str:
    return f"""
        WITH totals AS (
            SELECT match_id, {team}, {role}_id, {_select_list(totals)}
            FROM {database}.fct_deliveries WHERE {role}_id IS NOT NULL GROUP BY match_id, {team}, {role}_id
        ), match_versions AS (
            SELECT match_id, match_date_key, count(*) AS versions
            FROM {database}.dim_matches GROUP BY match_id, match_date_key
        ), dated AS (
            SELECT /*+ {match_join}(match_versions) */ match_id, match_date_key, {team}, {role}_id,
                   {_select_list({total: f"{total} * versions" for total in totals})}
            FROM totals JOIN match_versions USING (match_id)
        )
        SELECT /*+ {player_join}(players) */
               match_id, match_date_key, {team}, {role}_id, player_name AS {role}_name, {_select_list(figures)}
        FROM dated LEFT JOIN {database}.dim_players AS players ON player_id = {role}_id"""


def _select_list(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in columns.items()
    )
