"""Row-level validation that splits the source into accepted and quarantined rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from creaseline.functions.dates import safe_date
from creaseline.functions.expressions import null_safe_sum, all_not_null, string_literal
from creaseline.operators.joins import join_selective
from creaseline.operators.key_sets import find_duplicate_integer_keys
from creaseline.operators.reshape import distinct_rows
from creaseline.session import run_concurrently
from creaseline.sources.schemas import BALL_KEY, EXTRAS_COLUMNS, RUN_COLUMNS
from creaseline.sources.scratch import materialize
from creaseline.sources.sinks import write_table
from creaseline.sources.table import Table

# Maps each failure reason to the SQL predicate that triggers it. Reasons are reported in this order.
RULES = {
    "missing_key": f"NOT {all_not_null(BALL_KEY)}",
    "repeated_key": "_is_repeated",
    "missing_player": f"NOT {all_not_null(['batter', 'bowler', 'non_striker'])}",
    "bad_date": f"{safe_date('dates_1')} IS NULL",
    "bad_runs": (
        f"NOT {all_not_null(RUN_COLUMNS)} OR least({', '.join(RUN_COLUMNS)}) < 0"
        f" OR {null_safe_sum('runs_batter', 'runs_extras')} != runs_total"
    ),
    "bad_extras": f"{null_safe_sum('runs_extras')} != {null_safe_sum(*EXTRAS_COLUMNS)}",
    "bad_wicket": "(wicket_kind IS NULL) != (wicket_player_out IS NULL)",
}


class ValidationResult(NamedTuple):
    """The stored accepted and quarantined outputs, which together contain every source row."""

    accepted: DataFrame
    quarantined: DataFrame


def with_failure_reasons(raw: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with a comma-separated list of failed rules, empty for valid rows."""
    return _apply_rules(raw, materialize(find_duplicate_integer_keys(raw, BALL_KEY)))


def _apply_rules(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    flagged = join_selective(
        df, duplicate_keys.selectExpr("*", "true AS _is_repeated"), BALL_KEY, "left"
    )
    reason_exprs = ", ".join(
        f"if({condition}, {string_literal(reason)}, NULL)"
        for reason, condition in RULES.items()
    )
    return flagged.selectExpr(*df.columns, f"concat_ws(',', {reason_exprs}) AS reasons")


def validate_deliveries(raw: DataFrame, target: str) -> ValidationResult:
    """Write valid rows unchanged to ``target``/accepted and invalid rows with reasons to ``target``/quarantine.

    Rows that share a key all fail, for a duplicate or null key, so rows can be routed by key alone.
    Invalid keys are found using only the columns the rules need, and only their rows are re-evaluated in full.
    """
    spark = raw.sparkSession
    duplicate_keys = materialize(find_duplicate_integer_keys(raw, BALL_KEY))
    invalid_keys = materialize(
        distinct_rows(
            _apply_rules(raw, duplicate_keys).filter("reasons != ''"), BALL_KEY
        )
    )
    valid_rows, invalid_rows = (
        join_selective(raw, invalid_keys, BALL_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return ValidationResult(
        *run_concurrently(
            spark,
            lambda: write_table(valid_rows, Table(spark, f"{target}/accepted")),
            lambda: write_table(
                _apply_rules(invalid_rows, duplicate_keys),
                Table(spark, f"{target}/quarantine"),
            ),
        )
    )
