"""Incremental loads and reads of a delivery fact table partitioned by match date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from creaseline.functions.expressions import named_exprs, total
from creaseline.models.staging import STAGED_BALL_KEY
from creaseline.operators.joins import join_selective, join_null_safe
from creaseline.operators.reshape import find_changed_rows
from creaseline.sources.layouts import DEFAULT_PARTITION
from creaseline.sources.scratch import materialize, scratch_scope
from creaseline.sources.sinks import merge_on_key, write_table
from creaseline.sources.table import Table


def load_by_date(fact: DataFrame, table: Table) -> DataFrame:
    """Upsert deliveries dated on or after the high watermark (the latest stored match date) and return the table.

    The first load writes everything. Later loads pick up corrections from the watermark onward but, unlike key-based
    loads, miss undated and late-arriving deliveries. The table must be partitioned by match date.

    The load is a no-op if all rows from the watermark onward are already stored unchanged. Repeating the merge is
    not idempotent: the watermark has advanced, so it would delete earlier-dated versions of the same deliveries.
    """
    if not table.exists():
        return write_table(fact, table)
    latest_partition = table.read(
        [
            max(
                (entry.partition for entry in table.commit.entries),
                default=DEFAULT_PARTITION,
            )
        ]
    )
    watermark = latest_partition.selectExpr("max(match_date_key)").first()[0]
    if watermark is None:
        return table.read()
    with scratch_scope(table.spark):
        increment = materialize(fact.filter(f"match_date_key >= {watermark}"))
        max_date_key, min_match_id, max_match_id = increment.selectExpr(
            "max(match_date_key)", "min(match_id)", "max(match_id)"
        ).first()
        if (
            max_date_key is None
            or max_date_key == watermark
            and _is_stored(
                increment, latest_partition.filter(f"match_date_key = {watermark}")
            )
        ):
            return table.read()
        match_filter = col("match_id").between(
            lit(min_match_id), lit(max_match_id)
        ) | isnull("match_id")
        return merge_on_key(increment, table, STAGED_BALL_KEY, within=match_filter)


def _is_stored(increment: DataFrame, existing: DataFrame) -> bool:
    matched_rows = join_selective(
        existing, increment.select(*STAGED_BALL_KEY), STAGED_BALL_KEY, "left_semi"
    )
    return find_changed_rows(matched_rows, increment).isEmpty()


def read_date_range(table: Table, start_date: date, end_date: date) -> DataFrame:
    """Read deliveries for matches from ``start_date`` to ``end_date`` inclusive, using partition pruning."""
    layout = table.commit.layout
    date_keys = [f"{day:%Y%m%d}" for day in (start_date, end_date)]
    partition_bounds = [
        layout.partition.replace("match_date_key", key) for key in date_keys
    ]
    pruned = table.read().filter(
        f"{layout.column} BETWEEN {' AND '.join(partition_bounds)}"
    )
    return pruned.filter(f"match_date_key BETWEEN {' AND '.join(date_keys)}")


def summarise_by_day(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by match date, with a separate row for undated matches."""
    team_totals = fact.groupBy("match_date_key", "match_id", "batting_team_id").agg(
        *named_exprs(
            deliveries="count(*)",
            runs=total("runs_total"),
            wickets="count_if(is_wicket)",
        )
    )
    return team_totals.groupBy("match_date_key").agg(
        *named_exprs(
            deliveries="sum(deliveries)",
            matches="count(DISTINCT match_id)",
            batting_teams="count(DISTINCT batting_team_id)",
            runs="sum(runs)",
            wickets="sum(wickets)",
        )
    )


def summarise_by_year(stored_fact: DataFrame) -> DataFrame:
    """Return the row count, distinct delivery count, total runs and data file count for each match year."""
    with_year_and_file = stored_fact.select(
        "*",
        *named_exprs(
            match_year="int(match_date_key div 10000)", file="input_file_name()"
        ),
    )
    per_delivery = with_year_and_file.groupBy("match_year", *STAGED_BALL_KEY).agg(
        *named_exprs(copies="count(*)", runs=total("runs_total"))
    )
    totals = named_exprs(
        deliveries="sum(copies)", delivery_keys="count(*)", runs="sum(runs)"
    )
    file_counts = with_year_and_file.groupBy("match_year").agg(
        *named_exprs(files="count(DISTINCT file)")
    )
    return join_null_safe(
        per_delivery.groupBy("match_year").agg(*totals), file_counts, ["match_year"]
    )
