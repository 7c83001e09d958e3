"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from creaseline.analytics import queries as analytics
from creaseline.models.dimensions import dim_officials, dim_players, dim_teams
from creaseline.models.records import INNINGS_KEY
from creaseline.models.star import read_staged, read_star
from creaseline.models.windows import ORDER_IN_INNINGS, MatchWindows
from creaseline.operators.joins import join_null_safe, join_salted
from creaseline.quality import queries as quality
from creaseline.session import GROUP_ROWS
from tests.compare import assert_results_equal
from tests.conftest import LARGE_SCALE_CONF, session_with


def get_physical_plan(df: DataFrame) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> list[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [name for schema in schemas for name in re.findall(r"(\w+):", schema)]


@pytest.mark.parametrize(
    ("model", "count"), [(dim_players, 54), (dim_teams, 5), (dim_officials, 11)]
)
def test_unpivot_scans_each_required_column_once(spark, awkward_dir, model, count):
    scanned_columns = get_scanned_columns(model(read_staged(spark, awkward_dir)))
    assert len(scanned_columns) == len(set(scanned_columns)) == count


def test_fact_uses_broadcast_joins_when_dimensions_are_small(spark, awkward_dir):
    plan = get_physical_plan(read_star(spark, awkward_dir).fact)
    assert plan.count("BroadcastHashJoin") == 10 and "SortMergeJoin" not in plan


def test_fact_is_shuffled_once_when_dimensions_are_large(spark, awkward_dir):
    fact_df = read_star(session_with(spark, LARGE_SCALE_CONF), awkward_dir).fact
    fact_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        fact_df.select("*")._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", formatted_plan)
    assert sum("runs_total" in columns for columns in shuffle_inputs) == 1


def test_aqe_splits_skewed_partition_when_joining_to_group_totals(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = (
        session_with(spark, conf)
        .range(0, 20000, numPartitions=8)
        .selectExpr("if(id < 500, id, 0) AS key", "id")
    )
    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize("splits", [1, 32])
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, splits):
    session = session_with(
        spark, {GROUP_ROWS: "500", "spark.sql.adaptive.enabled": "false"}
    )
    left_df = session.range(0, 16000, numPartitions=splits).selectExpr(
        "if(id % 100 = 0, id, 0) AS key"
    )
    right_df = session.range(0, 16000, 200).selectExpr("id AS key", "id AS partner")
    joined_df = join_salted(left_df, right_df, ["key"], "left")
    assert_results_equal(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        max(Counter(joined_df.selectExpr("spark_partition_id()").collect()).values())
        < 16000 / 3
    )


def test_oversized_innings_is_spread_across_partitions(spark):
    range_df = session_with(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "8"}
    ).range(6000)
    deliveries_df = range_df.selectExpr(
        "1L AS match_id",
        "1 AS innings",
        "id div 6 AS over_number",
        "id % 6 AS delivery_number",
    )
    numbered_df = MatchWindows(deliveries_df).running(
        deliveries_df, INNINGS_KEY, ORDER_IN_INNINGS, nth="1"
    )
    rows = numbered_df.selectExpr(
        "spark_partition_id()", "nth = 6 * over_number + delivery_number + 1"
    ).collect()
    assert all(is_correct for _, is_correct in rows)
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 0.6 * len(
        rows
    )


def test_all_matches_use_standard_windows_despite_outlier_delivery_number(spark):
    range_df = session_with(spark, {GROUP_ROWS: "100"}).range(600)
    deliveries_df = range_df.selectExpr(
        "id % 10", "1", "id", "if(id = 0, 9999, 1)"
    ).toDF(*INNINGS_KEY, *ORDER_IN_INNINGS)
    assert (
        not MatchWindows(deliveries_df)
        .running(deliveries_df, INNINGS_KEY, ORDER_IN_INNINGS, nth="1")
        .inputFiles()
    )


def test_season_leaders_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(analytics.season_leaders(spark, awkward_dir)),
    )


def test_ball_key_filters_are_pushed_down_to_scan(spark, awkward_dir):
    assert "EqualTo(innings,1)" in get_physical_plan(
        analytics.venue_profile(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.calendar_activity,
        analytics.fastest_milestones,
        analytics.substitute_impact,
        analytics.over_progression,
        quality.player_name_variants,
        quality.extract_change_log,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_dir, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|Python|Window .*\n.*Sort .*\n.*SinglePartition",
        plan,
    )
