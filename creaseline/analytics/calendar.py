"""Daily time series of match activity."""

from pyspark.sql import DataFrame

from creaseline.functions.dates import date_key, date_of_key
from creaseline.functions.expressions import named_exprs, total
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.scratch import materialize

_DAYS_PER_WEEK = 7


def calendar_activity(fact: DataFrame) -> DataFrame:
    """Return matches, deliveries and runs per calendar day, with a rolling 7-day match count and days since last play.

    Avoids an unpartitioned window: each day's match count is exploded to that day and the next six,
    and the last match date is forward-filled using a window partitioned by year.
    """
    metrics = {
        "matches": "count(DISTINCT match_id)",
        "deliveries": "count(*)",
        "runs": total("runs_total"),
    }
    daily_totals = materialize(
        filter_not_null(fact, ["match_date_key"])
        .groupBy("match_date_key")
        .agg(*named_exprs(**metrics))
        .selectExpr(f"{date_of_key('match_date_key')} AS full_date", *metrics)
    )
    rolling_counts = (
        daily_totals.selectExpr(
            f"explode(sequence(full_date, date_add(full_date, {_DAYS_PER_WEEK - 1}))) AS full_date",
            "matches",
        )
        .groupBy("full_date")
        .agg(*named_exprs(matches_last_7_days="sum(matches)"))
    )
    year_window = "PARTITION BY year(full_date) ORDER BY full_date"
    last_match_date = (
        f"max(if(deliveries > 0, full_date, earlier_year_play)) OVER ({year_window})"
    )
    return (
        _build_calendar(daily_totals)
        .join(daily_totals, "full_date", "left")
        .join(rolling_counts, "full_date", "left")
        .fillna(0)
        .selectExpr(
            f"{date_key('full_date')} AS date_key",
            "full_date",
            *metrics,
            "matches_last_7_days",
            f"datediff(full_date, {last_match_date}) AS idle_days",
        )
    )


def _build_calendar(daily_totals: DataFrame) -> DataFrame:
    """Build a date spine from the first match date to the last, with the latest match date from any earlier year."""
    return (
        daily_totals.groupBy(*named_exprs(year="year(full_date)"))
        .agg(*named_exprs(opening="min(full_date)", closing="max(full_date)"))
        .agg(
            *named_exprs(
                days="sequence(min(opening), max(closing))",
                closings="collect_list(closing)",
            )
        )
        .selectExpr("explode(days) AS full_date", "closings")
        .selectExpr(
            "full_date",
            "array_max(filter(closings, closing -> closing < full_date)) AS earlier_year_play",
        )
    )
