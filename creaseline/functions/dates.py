"""Date and timestamp expressions, independent of the session time zone and locale."""

from collections.abc import Sequence
from datetime import timedelta

from creaseline.functions.expressions import string_literal

# English weekday names (starting on Sunday) and month names.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()


def safe_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date, returning null if it is malformed or invalid.

    A plain cast would also accept ``2021``, ``2021-4-9`` and trailing text.
    """
    is_well_formed = f"octet_length({text}) = 10 AND {text} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS DATE) END"


def date_key(date: str) -> str:
    """Convert a date to an integer yyyyMMdd key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def date_of_key(key: str) -> str:
    """Convert a :func:`date_key` back to a date."""
    return f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"


def date_parts(date: str) -> dict[str, str]:
    """Return date part expressions keyed by column name. Sunday is day 0 and weeks are ISO weeks."""
    return {
        "year": f"year({date})",
        "month_number": f"month({date})",
        "day_of_month": f"day({date})",
        "day_of_week_number": f"dayofweek({date}) - 1",
        "day_of_year": f"dayofyear({date})",
        "week_of_year": f"weekofyear({date})",
        "quarter_of_year": f"quarter({date})",
    }


def day_name(date: str) -> str:
    """Return the full English name of the weekday."""
    return _nth(DAY_NAMES, f"dayofweek({date})")


def month_name(date: str) -> str:
    """Return the full English name of the month."""
    return _nth(MONTH_NAMES, f"month({date})")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(timestamp: str, duration: timedelta) -> str:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"(({epoch_micros} - pmod({epoch_micros}, {to_microseconds(duration)})) div {to_microseconds(duration)})"


def time_bucket_start(bucket_index: str, duration: timedelta) -> str:
    """Return the start timestamp of the bucket with the given :func:`time_bucket_index`."""
    return f"timestamp_micros(({bucket_index}) * {to_microseconds(duration)})"


def _nth(names: Sequence[str], position: str) -> str:
    return f"elt({position}, {', '.join(map(string_literal, names))})"
