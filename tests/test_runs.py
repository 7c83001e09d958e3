"""Tests for incremental warehouse runs and loads, including failure recovery and idempotency."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from creaseline.__main__ import main
from creaseline.models.star import Star
from creaseline.plans import queries
from creaseline.plans.backfill import FileBackfill
from creaseline.plans.data_tests import ColumnTests, run_data_tests
from creaseline.plans.dated_fact import load_by_date, read_date_range
from creaseline.plans.history import MatchHistory
from creaseline.plans.refresh import IncrementalMart
from creaseline.plans.warehouse import MATERIALIZATIONS, Warehouse
from creaseline.sources import scratch
from creaseline.sources.csv_lines import HEADER
from creaseline.sources.layouts import by_match_date
from creaseline.sources.readers import SourceSchemaError
from creaseline.sources.table import Table
from tests.builders import (
    create_dataframe,
    build_roster,
    build_short_match,
    values,
    write_parquet,
)
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.faults import Crash, crash_on_commit

INITIAL_SOURCE_ROWS = build_short_match() + build_short_match(match_id=2, season="gone")
# Match 1 is corrected, match 2 is withdrawn, and match 3 arrives late.
UPDATED_SOURCE_ROWS = build_short_match(runs_batter=1) + build_short_match(
    match_id=3, dates_1="2020-12-31", season="2020"
)


def build_unrelated_match(match_id: int, players: str, **overrides) -> list[dict]:
    """Build a single-delivery match between two players who appear nowhere else."""
    batter, bowler = players.split()
    key = {"match_id": match_id, "innings": 1, "over_number": 0, "delivery_number": 1}
    return [
        key
        | {
            "batter": batter,
            "bowler": bowler,
            "runs_batter": 1,
            "team_1": "X",
            "team_2": "Y",
        }
        | overrides
    ]


@pytest.fixture(scope="module")
def after_two_runs(spark, tmp_path_factory) -> dict:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.build(create_dataframe(spark, INITIAL_SOURCE_ROWS))
    return {
        model: df.toArrow()
        for model, df in warehouse.build(
            create_dataframe(spark, UPDATED_SOURCE_ROWS)
        ).items()
    }


def test_incremental_run_adds_late_matches_and_preserves_existing_rows(after_two_runs):
    assert after_two_runs["fct_deliveries"].num_rows == 33
    assert collect_sorted_rows(after_two_runs["dim_events"], "season") == [
        ("2020",),
        ("2021",),
        ("gone",),
    ]
    assert after_two_runs["dim_dates"].num_rows == 4


def test_mart_ignores_corrections_and_drops_withdrawn_matches(after_two_runs):
    scores = collect_sorted_rows(
        after_two_runs["player_match_performance"],
        "player_id",
        "match_id",
        "total_runs",
    )
    assert [score for score in scores if score[0] == "iA1"] == [
        ("iA1", 1, 14),
        ("iA1", 3, 14),
    ]


def test_retry_after_repeated_failures_matches_clean_run(
    spark, tmp_path, after_two_runs
):
    Warehouse(spark, str(tmp_path)).build(create_dataframe(spark, INITIAL_SOURCE_ROWS))
    for model in ["dim_events", "fct_deliveries", "player_match_performance"]:
        with crash_on_commit(f"{tmp_path}/{model}"), pytest.raises(Crash):
            Warehouse(spark, str(tmp_path)).build(
                create_dataframe(spark, UPDATED_SOURCE_ROWS)
            )
    for model, df in (
        Warehouse(spark, str(tmp_path))
        .build(create_dataframe(spark, UPDATED_SOURCE_ROWS))
        .items()
    ):
        assert_results_equal(df, after_two_runs[model])


def get_partition_filters(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return re.search(
        r"PartitionFilters: \[(.*?)\]",
        df._jdf.queryExecution().executedPlan().toString(),
    )[1]


def test_catalog_reflects_incremental_runs_compaction_and_full_refresh(
    spark, tmp_path, after_two_runs
):
    reader = spark.newSession()
    updated_path = write_parquet(tmp_path / "later.parquet", UPDATED_SOURCE_ROWS)

    def make_warehouse() -> Warehouse:
        return Warehouse(spark, str(tmp_path / "warehouse"))

    make_warehouse().build(
        create_dataframe(spark, INITIAL_SOURCE_ROWS), database="followed"
    )
    assert (
        reader.table("followed.stage_deliveries").count()
        == reader.table("followed.fct_deliveries").count()
        == 22
    )
    make_warehouse().build(updated_path)
    for model, expected in after_two_runs.items():
        assert_results_equal(
            reader.table(f"followed.{model}").select(expected.column_names), expected
        )
    for condition in ["match_month < 202101", "match_date_key = 20201231"]:
        for fact_df in (
            reader.table("followed.fct_deliveries"),
            make_warehouse().read("fct_deliveries"),
        ):
            assert (
                "match_month" in get_partition_filters(fact_df.filter(condition))
                and fact_df.filter(condition).count() == 11
            )
            assert re.search(
                "202101|202012", get_partition_filters(fact_df.filter(condition))
            )

    with crash_on_commit(make_warehouse().table("fct_deliveries").path), pytest.raises(
        Crash
    ):
        make_warehouse().build(updated_path, full_refresh=True)
    assert_results_equal(
        make_warehouse().read("fct_deliveries"), after_two_runs["fct_deliveries"]
    )
    refreshed = make_warehouse().build(updated_path, full_refresh=True)
    expected_star = Star.of(create_dataframe(spark, UPDATED_SOURCE_ROWS))
    assert_results_equal(refreshed["dim_events"], expected_star.dimensions.events)
    assert_results_equal(
        reader.table("followed.player_match_performance"), expected_star.mart
    )

    extended_star = Star.of(
        create_dataframe(spark, UPDATED_SOURCE_ROWS + build_short_match(match_id=4))
    )
    make_warehouse().load_fact(extended_star.staged, extended_star.dimensions)
    assert (
        make_warehouse().compact() == []
        and len(make_warehouse().read("fct_deliveries").inputFiles()) == 2
    )
    assert_results_equal(
        reader.table("followed.fct_deliveries").drop("match_month"), extended_star.fact
    )


def test_backfill_is_idempotent_when_rerun_or_failing_before_logging(spark, tmp_path):
    def build_csv_line(key: str) -> str:
        return key + "," * 116

    existing_line = build_csv_line("1,1,0,1")
    new_line = build_csv_line("1,1,5,1")
    file_lines = [
        ("a", HEADER),
        ("a", existing_line),
        ("a", new_line),
        ("a", "cut"),
        ("b", HEADER),
        ("b", new_line),
        ("b", build_csv_line(",1,0,1")),
    ]
    lines_df = values(spark, "file_name string, line_text string", file_lines)
    source_path = str(tmp_path / "source")
    Table(spark, source_path).replace(create_dataframe(spark, build_short_match()))

    def make_backfill() -> FileBackfill:
        return FileBackfill(Warehouse(spark, str(tmp_path)), Table(spark, source_path))

    with crash_on_commit(f"{tmp_path}/dim_events"), pytest.raises(Crash):
        make_backfill().load(lines_df)
    # The new delivery has no match attributes, creating a second version of the match that duplicates its mart rows.
    for _ in range(2):
        assert collect_sorted_rows(make_backfill().load(lines_df)) == [
            ("a", 4, 1, 1, 1, 1, 13, 20),
            ("b", 3, 0, 2, 0, 1, 13, 20),
        ]
    assert Table(spark, source_path).read().count() == 14
    assert collect_sorted_rows(make_backfill().quarantine.read()) == [
        ("a", "cut", "wrong_field_count")
    ]


def test_history_closes_changed_and_removed_versions_and_reopens_restored_matches(
    spark, tmp_path
):
    snapshots = {
        1: [(1, "A"), (1, "A"), (2, None), (None, "A")],
        2: [(1, "A"), (1, "B")],
        3: [(1, "B"), (2, None)],
    }
    for run_id in (1, 2, 2, 3, 3):
        matches_df = values(spark, "match_id int, winner string", snapshots[run_id])
        history_df = MatchHistory(spark, str(tmp_path)).record(matches_df, run_id)
    assert collect_sorted_rows(history_df) == [
        (1, "A", 1, 3, "changed"),
        (1, "B", 2, None, None),
        (2, None, 1, 2, "removed"),
        (2, None, 3, None, None),
    ]


def test_incremental_load_cleans_up_intermediate_tables(
    spark, tmp_path, awkward_dir, monkeypatch
):
    test_session = spark.newSession()
    original_shared_folder = scratch.shared_folder
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda session: (
            str(tmp_path)
            if session is test_session
            else original_shared_folder(session)
        ),
    )
    queries.fct_deliveries_incremental(test_session, awkward_dir)
    assert [folder.name for folder in tmp_path.glob("*/*")] == ["fct_deliveries"]


def test_invalid_source_schema_fails_before_any_write(spark, tmp_path):
    with pytest.raises(SourceSchemaError):
        Warehouse(spark, str(tmp_path)).build(
            create_dataframe(spark, INITIAL_SOURCE_ROWS).drop("replacement_reason")
        )
    assert not list(tmp_path.iterdir())


def test_cli_builds_warehouse_and_reports_failed_data_tests(spark, tmp_path):
    source_path = write_parquet(tmp_path / "raw.parquet", build_short_match())
    target_path = str(tmp_path / "warehouse")
    spark.catalog.createTable("default.listed_source", source_path)
    assert (
        main(
            [
                "build",
                "default.listed_source",
                target_path,
                "--table",
                "--database",
                "cricket",
            ]
        )
        == 0
    )
    assert main(["compact", target_path]) == 0
    assert main(["test", target_path]) == 0

    other_session = spark.newSession()
    assert other_session.table("cricket.player_match_performance").count() == 4
    assert other_session.table("cricket.stage_deliveries").count() == 11
    assert set(Warehouse(other_session, target_path).open()) == set(
        MATERIALIZATIONS
    ) - {"stage_deliveries"}
    assert collect_sorted_rows(
        other_session.sql("SELECT sum(total_runs) AS runs FROM batting_scorecard")
    ) == [(15,)]

    teams_table = Warehouse(spark, target_path).table("dim_teams")
    teams_table.append(teams_table.read())
    assert main(["test", target_path]) == 1


def test_cli_lists_and_runs_jobs(tmp_path, capsys):
    write_parquet(tmp_path / "raw_deliveries.parquet", build_short_match())
    assert main(["jobs"]) == 0 and "innings_totals" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "innings_totals",
                str(tmp_path),
                "--output",
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "totals"), "batting_team", "runs"
    ) == [("Alpha", 20), ("Beta", 2)]


def test_data_tests_run_on_any_table(spark):
    models = {"numbers": values(spark, "id int", zip([1, 1, 1, 2, None, None]))}
    report = run_data_tests(models, [ColumnTests("numbers", "id")])
    assert collect_sorted_rows(report.results, "test_name", "failures") == [
        ("not_null", 2),
        ("unique", 1),
    ]
    assert not report.passed


def test_load_by_date_upserts_rows_at_or_after_high_water_mark(spark, tmp_path):
    table = Table(spark, str(tmp_path), by_match_date("month"))
    initial_rows = build_unrelated_match(
        1, "A B", dates_1="2020-01-01"
    ) + build_unrelated_match(2, "A B", dates_1="2021-01-01")
    load_by_date(Star.of(create_dataframe(spark, initial_rows)).fact, table)
    updated_rows = [
        *build_unrelated_match(1, "A B", dates_1="2022-01-01"),
        *build_unrelated_match(2, "A B", dates_1="2021-01-01", runs_batter=6),
        *build_unrelated_match(3, "A B", dates_1="2019-01-01"),
        *build_unrelated_match(4, "A B"),
    ]
    fact_df = Star.of(create_dataframe(spark, updated_rows)).fact
    for _ in range(2):
        stored_rows = collect_sorted_rows(
            load_by_date(fact_df, table), "match_id", "match_date_key", "runs_batter"
        )
        assert stored_rows == [(1, 20220101, 1), (2, 20210101, 6)]


def test_load_by_date_rerun_keeps_both_versions_of_delivery(spark, tmp_path):
    table = Table(spark, str(tmp_path), by_match_date("month"))
    initial_rows = build_unrelated_match(1, "A B", dates_1="2020-01-01")
    load_by_date(Star.of(create_dataframe(spark, initial_rows)).fact, table)
    versions = build_unrelated_match(
        2, "A B", dates_1="2021-01-01"
    ) + build_unrelated_match(2, "A B", dates_1="2021-01-02")
    fact_df = Star.of(create_dataframe(spark, initial_rows + versions)).fact
    for _ in range(2):
        assert collect_sorted_rows(load_by_date(fact_df, table), "match_date_key") == [
            (20200101,),
            (20210101,),
            (20210102,),
        ]


def test_date_partitioned_fact_is_clustered_and_uses_partition_pruning(spark, tmp_path):
    days = ["2021-01-03", "2021-01-20", "2021-02-01", "TBD"]
    matches = [
        build_short_match(match_id=match_id, dates_1=day)
        for match_id, day in enumerate(days)
    ]
    fact_df = Star.of(
        create_dataframe(
            spark, [ball for interleaved in zip(*matches) for ball in interleaved]
        )
    ).fact
    table = Table(spark, str(tmp_path), by_match_date("month"))
    for _ in range(2):
        table.replace(fact_df)
    assert_results_equal(table.read(), fact_df)

    date_range_df = read_date_range(table, date(2020, 12, 1), date(2021, 1, 10))
    assert collect_sorted_rows(date_range_df, "match_id") == [(0,)] * 11
    assert "202101" in get_partition_filters(date_range_df)
    (file,) = table.read([202101]).inputFiles()
    arrow_table = pq.read_table(file, columns=["match_id", "batting_team_id"])
    assert [
        tuple(row.values()) for row in arrow_table.to_pylist()
    ] == collect_sorted_rows(arrow_table)


def test_refresh_recomputes_only_affected_matches_and_recovers_from_failure(
    spark, tmp_path
):
    unchanged_rows = [
        *build_unrelated_match(1, "Quiet Calm"),
        *build_unrelated_match(2, "Named Other"),
        *build_unrelated_match(3, "Third Fourth", venue="a-b", city="c"),
    ]
    # Match 5 registers an ID for a player named in match 2, and its venue key collides with match 3's.
    new_match_rows = build_unrelated_match(
        5, "New Newer", venue="a", city="b-c", **build_roster(1, [("id", "Named")])
    )
    updated_df = create_dataframe(spark, unchanged_rows + new_match_rows)
    changed_ids_df = values(spark, "match_id bigint", [(4,), (5,)])

    def make_mart() -> IncrementalMart:
        return IncrementalMart(spark, str(tmp_path))

    make_mart().build(
        create_dataframe(
            spark, unchanged_rows + build_unrelated_match(4, "Withdrawn Gone")
        )
    )
    initial_files = set(make_mart().mart.read().inputFiles())
    with crash_on_commit(f"{tmp_path}/player_match_performance"), pytest.raises(Crash):
        make_mart().refresh(updated_df, changed_ids_df)
    assert_results_equal(
        make_mart().refresh(updated_df, changed_ids_df), Star.of(updated_df).mart
    )
    current_files = set(make_mart().mart.read().inputFiles())
    written_ids_df = (
        spark.read.parquet(*current_files - initial_files).select("match_id").distinct()
    )
    assert initial_files < current_files and collect_sorted_rows(written_ids_df) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
