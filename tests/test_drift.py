"""Tests that the drift report compares individual deliveries only within mismatched blocks."""

from itertools import product

from creaseline.quality import load_audits
from tests.builders import values
from tests.compare import collect_sorted_rows

BALL_SCHEMA = "match_id bigint, innings int, over_in_innings int, delivery_in_over int, runs_total int"


def test_only_mismatched_blocks_are_grouped_by_delivery(spark, monkeypatch):
    session = spark.newSession()
    deliveries = [
        (match, 1, over, delivery, 1)
        for match, over, delivery in product((1, 2, 3), range(20), range(1, 7))
    ]
    stored_df = values(session, BALL_SCHEMA, deliveries)
    rebuilt_df = values(session, BALL_SCHEMA, [(1, 1, 0, 1, 4), *deliveries[1:]])
    compared_dfs = []
    original_group_by = type(stored_df).groupBy

    def group_by_spy(df, *columns):
        if df.sparkSession is session and "delivery_in_over" in map(str, columns):
            compared_dfs.append(df)
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(stored_df), "groupBy", group_by_spy)
    report_df = load_audits.fact_drift_report(stored_df, rebuilt_df)
    assert collect_sorted_rows(report_df.drop("delivery_key")) == [
        (1, "stale", 1, 1, 3)
    ]
    assert [df.count() for df in compared_dfs] == [2 * 8 * 6]


def test_detects_drift_from_swaps_duplicates_and_null_keys_within_block(either_spark):
    unchanged_rows = [(1, 1, 0, 3, 6), (None, None, None, 1, 1)]
    stored_rows = [
        (1, 1, 0, 1, 1),
        (1, 1, 0, 2, 4),
        (2, 1, 0, 1, 2),
        (2, 1, 0, 1, 2),
        (None, None, None, None, None),
    ]
    rebuilt_rows = [
        (1, 1, 0, 1, 4),
        (1, 1, 0, 2, 1),
        (2, 1, 0, 1, 2),
        (2, 1, 0, 2, 2),
        (3, 1, 0, 1, 1),
    ]
    report_df = load_audits.fact_drift_report(
        *(
            values(either_spark, BALL_SCHEMA, unchanged_rows + rows)
            for rows in (stored_rows, rebuilt_rows)
        )
    )
    assert collect_sorted_rows(report_df.drop("delivery_key")) == [
        (1, "stale", 1, 1, -3),
        (1, "stale", 1, 1, 3),
        (2, "stale", 2, 1, -2),
        (None, "orphaned", 1, 0, 0),
    ]
