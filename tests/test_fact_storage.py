"""Tests that the fact table's hashed key, its largest column, is excluded from shuffles and sorts."""

import pyarrow.parquet as pq

from creaseline.models.star import Star
from creaseline.plans.dated_fact import load_by_date
from creaseline.sources.layouts import MATCH_MONTH_LAYOUT
from creaseline.sources.table import Table
from creaseline.sources.upkeep import compact
from tests.builders import create_dataframe, build_short_match
from tests.compare import assert_results_equal
from tests.volumes import get_shuffled_columns, get_sort_input_columns, capture_writes


def test_fact_write_hashes_keys_after_shuffle(spark, tmp_path):
    fact_df = Star.of(
        create_dataframe(
            spark.newSession(), build_short_match() + build_short_match(match_id=None)
        )
    ).fact
    Table(fact_df.sparkSession, str(tmp_path), MATCH_MONTH_LAYOUT).replace(fact_df)
    reopened_table = Table(fact_df.sparkSession, str(tmp_path))
    assert get_shuffled_columns(reopened_table.arranged(fact_df)) & {
        "delivery_key",
        "runs_total",
    } == {"runs_total"}
    assert all(
        file.endswith(".zstd.parquet") for file in reopened_table.read().inputFiles()
    )
    assert_results_equal(reopened_table.read(), fact_df)


def test_fact_compaction_hashes_keys_after_shuffle(spark, tmp_path, monkeypatch):
    fact_df = Star.of(create_dataframe(spark.newSession(), build_short_match())).fact
    table = Table(fact_df.sparkSession, str(tmp_path), MATCH_MONTH_LAYOUT)
    for innings in (1, 2):
        table.append(fact_df.filter(f"innings = {innings}"))
    shuffled_columns = set()
    original_rewrite = table.rewrite

    def rewrite_spy(retained, df, origin):
        shuffled_columns.update(get_shuffled_columns(df))
        original_rewrite(retained, df, origin)

    monkeypatch.setattr(table, "rewrite", rewrite_spy)
    compact(table)
    assert shuffled_columns & {"delivery_key", "runs_total"} == {"runs_total"}
    assert_results_equal(table.read(), fact_df)


def test_load_by_date_hashes_keys_after_sort(spark, tmp_path, monkeypatch):
    deliveries = build_short_match() + build_short_match(
        match_id=2, dates_1="2021-01-04"
    )
    fact_df = Star.of(create_dataframe(spark.newSession(), reversed(deliveries))).fact
    table = Table(fact_df.sparkSession, str(tmp_path / "fact"), MATCH_MONTH_LAYOUT)
    written_dfs = capture_writes(fact_df.sparkSession, monkeypatch, "fact")
    load_by_date(fact_df.filter("match_id = 1"), table)
    stored_df = load_by_date(fact_df, table)
    assert_results_equal(stored_df, fact_df)
    for arrow_table in map(pq.read_table, stored_df.inputFiles()):
        assert arrow_table.equals(
            arrow_table.sort_by(
                [(column, "ascending") for column in MATCH_MONTH_LAYOUT.cluster_by]
            )
        )
    assert [
        get_sort_input_columns(df) & {"delivery_key", "runs_total"}
        for df in written_dfs
    ] == [{"runs_total"}] * 2
