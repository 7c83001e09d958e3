"""Tests for splitting source rows by key into accepted and quarantined rows."""

from creaseline.operators.checks import find_duplicate_keys
from creaseline.operators.key_sets import find_duplicate_integer_keys
from creaseline.quality import validation
from tests.builders import create_dataframe, build_short_match, values
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.volumes import get_formatted_plan


def test_valid_rows_are_written_without_reevaluating_validation_rules(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    plans = {}
    original_write_table = validation.write_table

    def write_table_spy(df, table):
        if df.sparkSession is session:
            plans[table.path] = get_formatted_plan(df)
        return original_write_table(df, table)

    monkeypatch.setattr(validation, "write_table", write_table_spy)
    first, second, *valid_rows = build_short_match()
    invalid_rows = [
        first,
        first | {"batter": None},
        second | {"dates_1": None},
        *[second | {"innings": None}] * 2,
    ]
    validated = validation.validate_deliveries(
        create_dataframe(session, valid_rows + invalid_rows), str(tmp_path)
    )
    assert "bad_date" not in plans[f"{tmp_path}/accepted"]
    assert_results_equal(validated.accepted, create_dataframe(session, valid_rows))
    expected_reasons = [
        "bad_date",
        "missing_key",
        "missing_key",
        "repeated_key",
        "repeated_key,missing_player",
    ]
    assert collect_sorted_rows(validated.quarantined, "reasons") == list(
        zip(expected_reasons)
    )


def test_packed_integer_keys_detect_all_duplicates(either_spark):
    keys = [
        (over, ball)
        for over in [None, *range(-9, 10)]
        for ball in [None, *range(-9, 10)]
    ]
    df = values(
        either_spark, "over int, ball int", [*keys, *keys[::37], (7, 7), (7, 7)]
    )
    assert_results_equal(
        find_duplicate_integer_keys(df, df.columns), find_duplicate_keys(df, df.columns)
    )
