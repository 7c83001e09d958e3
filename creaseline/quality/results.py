"""Reconciliation of recorded match results against delivery data."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import (
    IS_REGULAR_INNINGS,
    WICKETS_PER_INNINGS,
    is_dismissal,
)
from creaseline.functions.expressions import named_exprs
from creaseline.models.records import ball_records, match_records

_VERDICT_EXPR = """
    CASE WHEN method IS NOT NULL OR match_result = 'no result' THEN 'not_decided_by_runs'
         WHEN first_total IS NULL OR second_total IS NULL THEN 'innings_missing'
         WHEN winner IS DISTINCT FROM implied_winner THEN 'other_winner'
         WHEN by_runs IS DISTINCT FROM implied_runs OR by_wickets IS DISTINCT FROM implied_wickets THEN 'other_margin'
         ELSE 'agrees' END"""


def match_result_audit(raw: DataFrame) -> DataFrame:
    """Compare each match's recorded winner and margin with those implied by its innings totals, adding a ``verdict``.

    This catches errors that a sequence gap check cannot: a truncated innings or incorrect runs.
    """
    result_columns = ["winner", "by_runs", "by_wickets"]
    matches = match_records(
        raw, "team_1", "team_2", "method", "match_result", *result_columns
    )
    totals = (
        ball_records(raw.filter(IS_REGULAR_INNINGS), "runs_total", "wicket_kind")
        .groupBy("match_id")
        .agg(
            *named_exprs(
                first_total="sum(coalesce(runs_total, 0)) FILTER (WHERE innings = 1)",
                second_total="sum(coalesce(runs_total, 0)) FILTER (WHERE innings = 2)",
                chasers_out=f"count_if(innings = 2 AND {is_dismissal('wicket_kind')})",
            )
        )
    )
    implied_exprs = {
        "implied_winner": "CASE sign(first_total - second_total) WHEN 1 THEN team_1 WHEN -1 THEN team_2 END",
        "implied_runs": "if(first_total > second_total, first_total - second_total, NULL)",
        "implied_wickets": f"if(first_total < second_total, {WICKETS_PER_INNINGS} - chasers_out, NULL)",
    }
    return (
        matches.join(totals, "match_id", "left")
        .select("*", *named_exprs(**implied_exprs))
        .selectExpr(
            "match_id",
            "first_total",
            "second_total",
            *result_columns,
            *implied_exprs,
            f"{_VERDICT_EXPR} AS verdict",
        )
    )
