"""Data tests that check each model's key is non-null and unique."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creaseline.functions.expressions import string_literal
from creaseline.models.staging import STAGED_BALL_KEY
from creaseline.operators.checks import count_key_failures
from creaseline.operators.reshape import union_all, unpivot_groups
from creaseline.sources.scratch import materialize


@dataclass(frozen=True)
class ColumnTests:
    """The tests declared for one column of one model.

    For a hashed key, ``parts`` may list narrower columns that map to it one-to-one; these are used to find duplicates.
    """

    model: str
    column: str
    tests: Sequence[str] = ("unique", "not_null")
    parts: Sequence[str] = ()


KEY_TESTS = (
    ColumnTests("dim_dates", "date_key"),
    ColumnTests("dim_events", "event_id"),
    ColumnTests("dim_teams", "team_id"),
    ColumnTests("dim_venues", "venue_id"),
    ColumnTests("dim_players", "player_id"),
    ColumnTests("dim_officials", "official_id"),
    ColumnTests("dim_matches", "match_id"),
    ColumnTests("fct_deliveries", "delivery_key", parts=STAGED_BALL_KEY),
)


@dataclass(frozen=True)
class DataTestReport:
    """One result row per test, and whether all of them passed."""

    results: DataFrame
    passed: bool


def run_data_tests(
    models: Mapping[str, DataFrame], specs: Sequence[ColumnTests] = KEY_TESTS
) -> DataTestReport:
    """Run all declared tests without stopping on failures. Tests on the same column share a single scan."""
    results = materialize(
        union_all(_run_column_tests(models[spec.model], spec) for spec in specs)
    )
    return DataTestReport(results, results.filter("NOT passed").isEmpty())


def _run_column_tests(model: DataFrame, spec: ColumnTests) -> DataFrame:
    return unpivot_groups(
        count_key_failures(model, spec.column, spec.parts),
        ["model", "column_name", "test_name", "failures", "passed"],
        [
            (*map(string_literal, [spec.model, spec.column, test]), test, f"{test} = 0")
            for test in spec.tests
        ],
    )
