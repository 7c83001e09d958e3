"""Whole runs over a data folder, each into a new target under ``spark.checkpoint.dir``.

A job with two loads runs first on the folder's deliveries and then on the later source: the same
deliveries with the folder's next extract and withdrawals applied.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from creaseline.models.dimensions import dim_dates, dim_officials, dim_teams, dim_venues
from creaseline.models.matches import dim_matches
from creaseline.models.staging import stage_deliveries
from creaseline.models.star import (
    Star,
    build_match_level_tables,
    read_staged,
    read_star,
)
from creaseline.operators import joins
from creaseline.plans.backfill import FileBackfill
from creaseline.plans.data_tests import run_data_tests
from creaseline.plans.dated_fact import (
    summarise_by_day,
    load_by_date,
    summarise_by_year,
)
from creaseline.plans.history import MatchHistory
from creaseline.plans.recovery import simulate_restart
from creaseline.plans.refresh import IncrementalMart
from creaseline.plans.warehouse import MATERIALIZATIONS, Warehouse, describe_models
from creaseline.quality.catalog_audit import catalog_contents
from creaseline.session import run_concurrently
from creaseline.sources import sinks
from creaseline.sources.extracts import Extract, read_extract, read_updated_source
from creaseline.sources.layouts import MATCH_MONTH_LAYOUT
from creaseline.sources.readers import input_path, read_deliveries, read_input
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import with_scratch_scope, materialize, new_scratch_path
from creaseline.sources.table import Table


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve models into an empty target, and return a summary of the published models."""
    return describe_models(
        _create_warehouse(spark).build(input_path(data_dir, "raw_deliveries"))
    )


@with_scratch_scope
def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse twice into one target, and return the mart after the second run."""
    warehouse = _create_warehouse(spark)
    warehouse.build(input_path(data_dir, "raw_deliveries"))
    return warehouse.build(read_updated_source(spark, data_dir))[
        "player_match_performance"
    ]


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's row count after the initial build and after an interrupted and restarted second run."""
    warehouse = _create_warehouse(spark)
    initial_summary = describe_models(
        warehouse.build(input_path(data_dir, "raw_deliveries"))
    )
    restart_summary = describe_models(
        simulate_restart(spark, read_updated_source(spark, data_dir), warehouse.target)
    )
    before = initial_summary.selectExpr("model", "row_count AS rows_before")
    return before.join(
        restart_summary.selectExpr("model", "row_count AS rows_after"), "model"
    )


def warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key tests on the dimension and fact tables, and return the results."""
    star = read_star(spark, data_dir)
    models = {
        "dim_dates": dim_dates(star.headers),
        "dim_events": star.dimensions.events,
        "dim_teams": star.dimensions.teams,
        "dim_venues": star.dimensions.venues,
        "dim_players": star.dimensions.players,
        "dim_officials": dim_officials(star.staged),
        "dim_matches": star.matches,
        "fct_deliveries": star.fact,
    }
    return run_data_tests(models).results


@with_scratch_scope
def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two runs and an in-place full refresh, which applies corrections and withdrawals."""
    warehouse = _create_warehouse(spark)
    updated_source = read_updated_source(spark, data_dir)
    warehouse.build(input_path(data_dir, "raw_deliveries"))
    warehouse.build(updated_source)
    return warehouse.build(updated_source, full_refresh=True)["fct_deliveries"]


@with_scratch_scope
def warehouse_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of all twelve models, read from the catalog by a separate session after two runs."""
    warehouse = _create_warehouse(spark)
    database = f"cricket_{uuid4().hex}"
    warehouse.build(input_path(data_dir, "raw_deliveries"), database=database)
    warehouse.build(read_updated_source(spark, data_dir))
    catalog_columns = catalog_contents(spark.newSession(), database, MATERIALIZATIONS)
    model_columns = catalog_columns.filter(
        f"NOT (model = 'fct_deliveries' AND column_name = '{MATCH_MONTH_LAYOUT.column}')"
    )
    return sinks.write_table(
        model_columns, Table(spark, f"{warehouse.target}/catalog_contents")
    )


def warehouse_file_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse on a stored copy of the source, backfill it from the exports, and return the load log."""
    warehouse = _create_warehouse(spark)
    source = Table(spark, f"{warehouse.target}/raw_deliveries")
    source.replace(read_deliveries(spark, data_dir))
    warehouse.build(source)
    return FileBackfill(warehouse, source).load(
        read_input(spark, data_dir, "delivery_file_lines")
    )


@with_scratch_scope
def match_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match history over three runs: before the extract, after it, and with withdrawals reverted."""
    source = read_deliveries(spark, data_dir)
    extract = read_extract(spark, data_dir)
    without_withdrawals = Extract(extract.deliveries, extract.withdrawals.limit(0))
    history = MatchHistory(spark, new_scratch_path(spark, "match-history"))
    for run_id, raw in enumerate(
        [source, extract.apply_to(source), without_withdrawals.apply_to(source)], 1
    ):
        history.record(
            dim_matches(*build_match_level_tables(stage_deliveries(raw))), run_id
        )
    return history.table.read()


@with_scratch_scope
def dim_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event dimension after two loads, retaining editions deleted from the source."""
    warehouse = _create_warehouse(spark)
    warehouse.load_events(read_staged(spark, data_dir))
    return warehouse.load_events(_read_updated_staged(spark, data_dir))


@with_scratch_scope
def fct_deliveries_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table twice by key, adding late-arriving deliveries but ignoring corrections and withdrawals."""
    warehouse = _create_warehouse(spark)
    return _load_twice(
        spark, data_dir, lambda star: warehouse.load_fact(star.staged, star.dimensions)
    )


@with_scratch_scope
def fct_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two date-based loads."""
    table = Table(spark, new_scratch_path(spark, "fct_deliveries"), MATCH_MONTH_LAYOUT)
    return _load_twice(spark, data_dir, lambda star: load_by_date(star.fact, table))


@with_scratch_scope
def fct_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table twice by key, and report each year's totals and file counts before and after compaction."""
    warehouse = _create_warehouse(spark)
    fact = _load_twice(
        spark, data_dir, lambda star: warehouse.load_fact(star.staged, star.dimensions)
    )
    before = materialize(
        summarise_by_year(fact).selectExpr("match_year", "files AS files_before")
    )
    warehouse.compact()
    after = joins.join_null_safe(
        summarise_by_year(warehouse.read("fct_deliveries")), before, ["match_year"]
    )
    report = after.selectExpr("* EXCEPT (files)", "files AS files_after")
    return sinks.write_table(
        report, Table(spark, f"{warehouse.target}/compaction_report")
    )


@with_scratch_scope
def fct_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month and clustered by match and batting team, and return daily totals."""
    table = Table(spark, new_scratch_path(spark, "fct_deliveries"), MATCH_MONTH_LAYOUT)
    return summarise_by_day(sinks.write_table(read_star(spark, data_dir).fact, table))


@with_scratch_scope
def mart_partial_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, refresh only the matches affected by the next extract, and return the result."""
    source = read_deliveries(spark, data_dir)
    extract = read_extract(spark, data_dir)
    mart = IncrementalMart(spark, new_scratch_path(spark, "mart"))
    mart.build(source)
    return mart.refresh(extract.apply_to(source), extract.match_ids())


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view and query it with SQL for each match's date and row count."""
    sinks.publish_view(read_staged(spark, data_dir), "stage_deliveries")
    return spark.sql(
        "SELECT match_id, max(match_date) AS match_date, count(*) AS deliveries FROM stage_deliveries GROUP BY match_id"
    )


@with_scratch_scope
def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team dimension after two loads that each overwrite it."""
    table = Table(spark, new_scratch_path(spark, "dim_teams"))
    sinks.write_table(dim_teams(read_staged(spark, data_dir)), table)
    return sinks.write_table(dim_teams(_read_updated_staged(spark, data_dir)), table)


@with_scratch_scope
def append_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue dimension after two loads that each append only new venues."""
    table = Table(spark, new_scratch_path(spark, "dim_venues"))
    sinks.append_new_keys(dim_venues(read_staged(spark, data_dir)), table, ["venue_id"])
    return sinks.append_new_keys(
        dim_venues(_read_updated_staged(spark, data_dir)), table, ["venue_id"]
    )


def exclude_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the next extract whose ball key is not yet in the source."""
    extract = read_input(spark, data_dir, "raw_deliveries_next").select(
        *BALL_KEY, "batter", "bowler", "runs_total"
    )
    return joins.exclude_existing_keys(
        extract, read_deliveries(spark, data_dir), BALL_KEY
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _load_twice(
    spark: SparkSession, data_dir: str, load: Callable[[Star], DataFrame]
) -> DataFrame:
    """Load the original source and then the updated one, whose dimensions are built during the first load."""
    _, updated_star = run_concurrently(
        spark,
        lambda: load(read_star(spark, data_dir)),
        lambda: Star.of(read_updated_source(spark, data_dir)),
    )
    return load(updated_star)


def _read_updated_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_deliveries(read_updated_source(spark, data_dir))
