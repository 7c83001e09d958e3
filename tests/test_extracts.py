"""Tests for applying an extract with too many deliveries to broadcast individually."""

from itertools import product

import pytest

from creaseline import specs
from creaseline.catalog import JOBS
from creaseline.session import BROADCAST_BYTES
from creaseline.sources.extracts import Extract
from creaseline.sources.schemas import DELIVERIES_SCHEMA, WITHDRAWALS_SCHEMA
from tests.builders import build_short_match, values, write_parquet
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.conftest import session_with
from tests.volumes import get_shuffled_columns, capture_intermediate_results

BALL_SCHEMA = (
    "match_id bigint, innings int, over_number int, delivery_number int, note string"
)
LOAD_JOBS = [
    "match_history_snapshot",
    "orphaned_fact_keys",
    "write_table",
    "append_new_keys",
    "dim_events_incremental",
    "fct_date_incremental",
    "mart_partial_refresh",
    "warehouse_full_refresh",
    "warehouse_catalog_publish",
    "warehouse_restart",
    "fact_drift_report",
    "warehouse_incremental_run",
    "fct_deliveries_incremental",
    "fct_compaction",
]


@pytest.fixture(scope="module")
def long_extract_dir(tmp_path_factory):
    def build_deliveries(matches, overs, **overrides):
        batches = (
            build_short_match(match_id=match, over_number=over, **overrides)
            for match, over in product(matches, overs)
        )
        return [row for batch in batches for row in batch]

    data_dir = tmp_path_factory.mktemp("long_extract")
    write_parquet(
        data_dir / "raw_deliveries.parquet", build_deliveries([1, 2, 3], range(6))
    )
    write_parquet(
        data_dir / "raw_deliveries_next.parquet",
        build_deliveries([2, 4], range(3, 9), winner="Beta", runs_total=2),
    )
    write_parquet(
        data_dir / "withdrawn_matches.parquet", [{"match_id": 3}], WITHDRAWALS_SCHEMA
    )
    return str(data_dir)


@pytest.mark.parametrize(("limit", "moves_rows"), [("0", True), ("10000", False)])
def test_extract_replaces_only_matching_deliveries(spark, limit, moves_rows):
    session = session_with(spark, {BROADCAST_BYTES: limit})
    numbers = [None, -(2**31), -8, -1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 2**31 - 1]
    keys = list(product([None, 1, 2, 2**40], [None, 1, 2], numbers, numbers))
    old_rows = [(*key, "old") for key in keys[::2] * 2]
    new_rows = [(*key, "new") for key in keys[::3] * 2]
    extract = Extract(
        values(session, BALL_SCHEMA, new_rows),
        values(session, "match_id bigint", [(2,), (2,), (None,)]),
    )
    merged_df = extract.apply_to(values(session, BALL_SCHEMA, old_rows))
    upserted_keys = {key for key in keys[::3] if None not in key}
    expected = [
        row
        for row in [
            *(row for row in old_rows if row[:4] not in upserted_keys),
            *new_rows,
        ]
        if row[0] != 2
    ]
    assert sorted(collect_sorted_rows(merged_df), key=str) == sorted(expected, key=str)
    assert ("note" in get_shuffled_columns(merged_df)) == moves_rows


@pytest.mark.parametrize("load", LOAD_JOBS)
def test_large_extract_does_not_materialize_full_source_rows(
    spark, long_extract_dir, monkeypatch, load
):
    session = session_with(spark, {BROADCAST_BYTES: "2000"})
    intermediate_dfs = capture_intermediate_results(session, monkeypatch)
    actual = JOBS[load](session, long_extract_dir).toArrow()
    assert actual.num_rows > 0
    assert max(len(df.columns) for df in intermediate_dfs) < len(DELIVERIES_SCHEMA) / 2
    if specs.has_sql_statement(load):
        assert_results_equal(actual, run_sql(long_extract_dir, specs.statement(load)))
