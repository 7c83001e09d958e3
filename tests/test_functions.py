import re
import sys
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from creaseline.functions import cricket, dates, keys, rates, text
from creaseline.functions.expressions import (
    null_safe_sum,
    string_literal,
    quote_identifier,
)
from tests.builders import values
from tests.conftest import session_with


def evaluate_expression(spark, schema: str, rows: list[tuple], expression: str) -> list:
    return values(spark, schema, rows).selectExpr(expression).toArrow()[0].to_pylist()


def test_surrogate_key_hashes_hyphen_joined_values(spark):
    rows = [
        ("Alpha", "club"),
        ("a-b", "c"),
        ("a", "b-c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
    ]
    alpha_key, *other_keys = evaluate_expression(
        spark, "x string, y string", rows, keys.surrogate_key("x", "y")
    )
    assert alpha_key == "461d5d2baec436d0a8a389be994a4bd6"
    assert (
        other_keys[0] == other_keys[1]
        and len(set(other_keys)) == 4
        and None not in other_keys
    )


def test_row_digest_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    assert len(
        set(
            evaluate_expression(
                spark, "x string, y string", rows, keys.row_digest(["x", "y"])
            )
        )
    ) == len(rows)


def test_safe_date_parses_only_valid_yyyy_mm_dd_dates(spark):
    invalid_dates = [
        "2021",
        "2021-04",
        "2021-4-9",
        " 2021-04-09",
        "2021-04-09\n",
        "2021-04-09T00",
        "2021-02-29",
        "0000-01-01",
    ]
    rows = [
        (date_string,)
        for date_string in ["2020-02-29", "0001-01-01", *invalid_dates, "", None]
    ]
    assert evaluate_expression(spark, "x string", rows, dates.safe_date("x")) == [
        date(2020, 2, 29),
        date.min,
        *[None] * 10,
    ]


def test_date_keys_round_trip(spark):
    days = [date.min, date(1582, 10, 10), date(2021, 1, 3), date.max, None]
    assert (
        evaluate_expression(
            spark, "x date", zip(days), dates.date_of_key(dates.date_key("x"))
        )
        == days
    )


def test_day_and_month_names_handle_date_skipped_by_time_zone(spark):
    samoa_session = session_with(spark, {"spark.sql.session.timeZone": "Pacific/Apia"})
    days = [(date(2011, 12, 30),), (None,)]
    assert evaluate_expression(samoa_session, "x date", days, dates.day_name("x")) == [
        "Friday",
        None,
    ]
    assert evaluate_expression(
        samoa_session, "x date", days, dates.month_name("x")
    ) == ["December", None]


def test_time_buckets_are_floored_before_and_after_epoch(spark):
    hour = timedelta(hours=1)
    timestamps = [datetime(year, 12, 31, 23, 59, tzinfo=UTC) for year in (1969, 2020)]
    bucket_starts = evaluate_expression(
        spark,
        "x timestamp",
        zip(timestamps),
        dates.time_bucket_start(dates.time_bucket_index("x", hour), hour),
    )
    assert bucket_starts == [timestamp.replace(minute=0) for timestamp in timestamps]


def test_ratios_round_exact_halves_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 301)
        for denominator in range(1, 201, 13)
    ]
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    assert (
        evaluate_expression(
            spark, "a bigint, b bigint", pairs, rates.rounded_ratio("a", "b")
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rate", "expected"),
    [
        (rates.batting_strike_rate, [21.25, 0, None]),
        (rates.economy_rate, [1.28, 0, None]),
        (rates.bowling_average, [0.21, None, None]),
        (rates.bowling_strike_rate, [0.21, None, None]),
    ],
)
def test_rates_with_zero_and_null_operands(spark, rate, expected):
    assert (
        evaluate_expression(
            spark, "a bigint, b bigint", [(17, 80), (5, 0), (None, 6)], rate("a", "b")
        )
        == expected
    )


def test_overs_notation(spark):
    assert evaluate_expression(
        spark, "x bigint", [(0,), (5,), (6,), (20,)], rates.overs_notation("x")
    ) == [0, 0.5, 1, 3.2]


def test_batting_milestones(spark):
    flags = f"array({', '.join(cricket.batting_milestones('x').values())})"
    neither = [False, False]
    fifty = [False, True]
    hundred = [True, False]
    assert evaluate_expression(
        spark, "x bigint", zip([49, 50, 99, 100, None]), flags
    ) == [neither, fifty, fifty, hundred, neither]


def test_base_letters_cover_all_of_unicode():
    letters = text.base_letters()
    for character in map(chr, range(sys.maxunicode + 1)):
        assert letters.get(character, "") == re.sub(
            "[^a-z]", "", unicodedata.normalize("NFD", character).lower()
        )
    assert {len(letter) for letter in letters.values()} == {1}


def test_normalize_name(spark):
    names = ["É. O'Dea-2", "É odea", "Łøß", None]
    assert evaluate_expression(
        spark, "x string", zip(names), text.normalize_name("x")
    ) == ["eodea", "eodea", "", None]


def test_identifiers_and_literals_escape_special_characters(spark):
    special_text = "it's a \\n `b`.c"
    assert spark.sql(
        f"SELECT {string_literal(special_text)} AS {quote_identifier(special_text)}"
    ).first().asDict() == {special_text: special_text}


def test_null_safe_sum_does_not_overflow(spark):
    assert evaluate_expression(
        spark, "a int, b int", [(2**31 - 1, 1), (None, None)], null_safe_sum("a", "b")
    ) == [2**31, 0]
