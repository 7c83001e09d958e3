from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from creaseline.session import run_concurrently
from creaseline.sources import csv_lines
from creaseline.sources.layouts import PartitionLayout
from creaseline.sources.patches import PatchedTable
from creaseline.sources.readers import (
    CatalogTable,
    SourceSchemaError,
    read_source,
    read_stream,
    build_source_query,
)
from creaseline.sources.schemas import DELIVERIES_SCHEMA
from creaseline.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    shared_folder,
    temporary_tables,
)
from creaseline.sources.sinks import append_new_keys, merge_on_key
from creaseline.sources.table import STREAM, Table
from creaseline.sources.upkeep import compact, compact_recent_writes
from tests.builders import create_dataframe, build_short_match, values, write_parquet
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.faults import Crash, crash_on_commit

KEY_RANGE_LAYOUT = PartitionLayout("key div 10")


@pytest.fixture
def pairs(spark):
    return lambda *rows: values(spark, "key int, value string", rows)


def test_read_source_returns_same_rows_from_path_and_catalog_table(spark, tmp_path):
    create_dataframe(spark, build_short_match()).createOrReplaceTempView("named_source")
    path = write_parquet(tmp_path / "raw.parquet", build_short_match())
    assert_results_equal(
        read_source(spark, path), read_source(spark, CatalogTable("named_source"))
    )
    assert_results_equal(
        spark.newSession().sql(build_source_query(spark, path)),
        read_source(spark, path),
    )
    assert build_source_query(spark, CatalogTable("named_source")) is None


def test_readers_do_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    path = write_parquet(tmp_path / "raw.parquet", build_short_match())
    session.conf.unset("spark.sql.files.openCostInBytes")
    initial_conf = dict(session.conf.getAll)
    read_source(session, path)
    read_stream(session, path, DELIVERIES_SCHEMA)
    assert dict(session.conf.getAll) == initial_conf


def test_read_source_normalizes_compatible_schema_differences(spark):
    raw_df = create_dataframe(spark, build_short_match())
    drifted_df = raw_df.drop("dates_6", "overs", "dates_1", "winner").selectExpr(
        "1 AS surplus",
        "CAST(20 AS DECIMAL(38, 0)) AS overs",
        "DATE '2021-01-03' AS dates_1",
        "'Alpha' AS WINNER",
        "*",
    )
    assert_results_equal(read_source(spark, drifted_df), raw_df)


def test_missing_and_mistyped_columns_are_all_reported(spark):
    invalid_df = (
        create_dataframe(spark, build_short_match())
        .drop("batter", "overs")
        .selectExpr("*", "20D AS overs")
    )
    with pytest.raises(
        SourceSchemaError, match="overs is double, not int; batter is missing"
    ):
        read_source(spark, invalid_df)


def test_csv_exports_are_split_into_deliveries_and_rejected_lines(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "\n".join([csv_lines.HEADER, '7,1,0,1,"Port, Old"' + "," * 115, "7,1"])
    )
    parsed_df = csv_lines.parse_lines(csv_lines.read_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(
        read_source(spark, csv_lines.get_valid_deliveries(parsed_df)),
        "match_id",
        "city",
    ) == [(7, "Port, Old")]
    assert collect_sorted_rows(csv_lines.get_rejected_lines(parsed_df)) == [
        ("export.csv", "7,1", "wrong_field_count")
    ]


def test_csv_parser_handles_unclosed_quote_reordered_header_and_quoted_empty_string(
    spark, tmp_path
):
    def build_csv_line(**fields: str) -> str:
        return ",".join(fields.get(name, "") for name in DELIVERIES_SCHEMA.names)

    valid_line = build_csv_line(
        match_id="1", wicket_kind='""', innings='""', city='"a ""b"""', batter='O"Neil'
    )
    truncated_line = build_csv_line(match_id="2", replacement_reason='"cut sh')
    reordered_header = csv_lines.HEADER.replace("batter,bowler", "bowler,batter")
    (tmp_path / "sound.csv").write_text(
        "\n".join([csv_lines.HEADER, valid_line, truncated_line])
    )
    (tmp_path / "swapped.csv").write_text(
        "\n".join([reordered_header, build_csv_line(match_id="3")])
    )
    parsed_df = csv_lines.parse_lines(csv_lines.read_lines(spark, str(tmp_path)))
    valid_rows = collect_sorted_rows(
        csv_lines.get_valid_deliveries(parsed_df),
        "wicket_kind",
        "innings",
        "city",
        "batter",
        "bowler",
    )
    assert valid_rows == [("", None, 'a "b"', 'O"Neil', None)]
    rejected_rows = collect_sorted_rows(
        csv_lines.get_rejected_lines(parsed_df), "file_name", "problem"
    )
    assert rejected_rows == [
        ("sound.csv", "bad_quoting"),
        ("swapped.csv", "wrong_header"),
        ("swapped.csv", "wrong_header"),
    ]


def test_scratch_scope_deletes_files_materialized_by_its_threads(spark):
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scoped_df.inputFiles()
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_sets_and_reuses_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session) == shared_folder(session) == checkpoint_dirs[1]


def test_temporary_tables_delete_only_their_own_files(spark):
    with temporary_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        other_df = materialize(spark.range(3))
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )
    assert other_df.count() == 3


def test_replace_keeps_previous_snapshot_readable(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, "old")))
    snapshot_df = table.read()
    table.replace(pairs((2, "new")))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(2, "new")]
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert len(table.unused_paths()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    ids_df = spark.range(0, 8, numPartitions=8)
    failing_df = ids_df.selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('lost'), '') AS value"
    )
    with pytest.raises(PySparkException):
        Table(spark, str(tmp_path)).append(failing_df)
    assert not Table(spark, str(tmp_path)).exists()

    Table(spark, str(tmp_path)).append(pairs((1, "kept")))
    with pytest.raises(PySparkException):
        Table(spark, str(tmp_path)).replace(failing_df)
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(1, "kept")]


def test_corrupt_commit_is_not_treated_as_missing_table(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "0000000001.json").write_text("{")
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path))


def test_commit_from_stale_writer_is_rejected(spark, tmp_path, pairs):
    first_writer = Table(spark, str(tmp_path))
    stale_writer = Table(spark, str(tmp_path))
    first_writer.append(pairs((1, "first")))
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs((2, "second")))


def test_append_rejects_schema_mismatch(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs((1, "a")))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))


def test_append_new_keys_keeps_in_batch_duplicates_and_adds_null_key_once(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path))
    append_new_keys(pairs((1, "a"), (None, "b")), table, ["key"])
    for _ in range(2):
        stored_df = append_new_keys(
            pairs((1, "corrected"), (None, "b"), (2, "c"), (2, "c")), table, ["key"]
        )
        assert collect_sorted_rows(stored_df) == [
            (1, "a"),
            (2, "c"),
            (2, "c"),
            (None, "b"),
        ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, pairs):
    Table(spark, str(tmp_path), KEY_RANGE_LAYOUT).replace(
        pairs((1, "moves"), (11, "stays"), (21, "stays"), (None, "stays"))
    )
    table = Table(spark, str(tmp_path))
    unaffected_files = table.read([1]).inputFiles()
    updates_df = pairs((22, "moves"))
    merged_df = merge_on_key(updates_df, table, ["value"])
    assert collect_sorted_rows(merged_df) == [
        (11, "stays"),
        (21, "stays"),
        (22, "moves"),
        (None, "stays"),
    ]
    assert (
        table.read([1]).inputFiles() == unaffected_files
        and not table.read([0]).inputFiles()
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path, pairs):
    for batch_id, key in [(0, 1), (1, 2), (1, 2)]:
        Table(spark, str(tmp_path), KEY_RANGE_LAYOUT).append(
            pairs((key, "a")), STREAM, batch_id
        )
    reopened = Table(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [(1, "a"), (2, "a")]
    assert reopened.includes_batch(1) and not reopened.includes_batch(2)


def test_patches_replace_groups_and_compact_without_rewriting_large_base_files(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("creaseline.sources.upkeep._WRITES_PER_PARTITION", 2)
    expected = {
        1: [str(number**9) for number in range(5000)],
        2: ["old"],
        3: ["old"],
        11: ["old"],
        None: ["old"],
    }
    patched = PatchedTable(Table(spark, str(tmp_path), KEY_RANGE_LAYOUT), ["key"])

    def build_df(groups: dict):
        return pairs(
            *(
                (key, value)
                for key, group_values in groups.items()
                for value in group_values
            )
        )

    patched.replace(build_df(expected))
    base_files = patched.read([0]).inputFiles()
    for step, deleted_key in enumerate([2, 11, 12, None]):
        changes = {3: [f"v{step}"] * 2, 12: [f"v{step}"], deleted_key: []}
        patched.replace_groups(
            build_df(changes), pairs(*((key, None) for key in changes))
        )
        expected |= changes
        assert_results_equal(patched.read(), build_df(expected))
    assert (
        set(base_files) < set(patched.read([0]).inputFiles())
        and len(patched.table.commit.entries) <= 6
    )


def test_compact_recent_writes_bounds_commit_entry_count(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("creaseline.sources.upkeep._WRITES_PER_PARTITION", 2)
    table = Table(spark, str(tmp_path))
    for key in range(7):
        table.append(pairs((key, "a")), STREAM)
        compact_recent_writes(table, STREAM)
    assert collect_sorted_rows(table.read(), "key") == list(zip(range(7)))
    assert len(table.commit.entries) <= 2 and len(table.unused_paths()) <= 3


def test_compact_merges_only_small_files_and_recovers_from_failure(
    spark, tmp_path, pairs
):
    table = Table(
        spark, str(tmp_path), PartitionLayout("key div 10", cluster_by=["key"])
    )
    large_df = spark.range(0, 10_000, numPartitions=2).selectExpr(
        "1 AS key", "md5(string(id)) AS value"
    )
    table.rewrite([], large_df.union(pairs((5, "small"), (11, "alone"))), "batch")
    table.append(pairs((4, "small"), (None, "small")))
    table.append(pairs((None, "small")))
    expected = table.read().toArrow()
    initial_files = set(table.read().inputFiles())

    with crash_on_commit(table.path), pytest.raises(Crash):
        compact(table, target_bytes=20_000)
    assert set(Table(spark, table.path).read().inputFiles()) == initial_files
    compact(table, target_bytes=20_000)
    table.free_unused()
    compacted_files = set(table.read().inputFiles())
    assert_results_equal(table.read(), expected)
    assert (
        len(initial_files) == 7
        and len(compacted_files) == len(list(tmp_path.rglob("*.parquet"))) == 5
        and len(compacted_files & initial_files) == 3
    )
    compact(table, target_bytes=20_000)
    assert set(table.read().inputFiles()) == compacted_files


def test_free_unused_deletes_only_files_written_by_current_process(
    spark, tmp_path, pairs
):
    (tmp_path / "data" / "write_id=earlier").mkdir(parents=True)
    table = Table(spark, str(tmp_path))
    for value in ("old", "new"):
        table.replace(pairs((1, value)))
    table.free_unused()
    assert table.unused_paths() == [
        f"{tmp_path}/data/write_id=earlier"
    ] and collect_sorted_rows(table.read()) == [(1, "new")]


def test_compact_preserves_rows_and_origins(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path))
    table.append(pairs((0, "loaded")))
    for key in (1, 2, 3):
        table.append(pairs((key, "streamed")), STREAM)
    compact(table)
    assert len(table.read().inputFiles()) == 2 and table.read().count() == 4
    assert collect_sorted_rows(table.read(origin=STREAM), "key") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (11, "b")]])
def test_table_query_returns_only_current_rows(spark, tmp_path, pairs, rows):
    table = Table(spark, str(tmp_path), KEY_RANGE_LAYOUT)
    table.replace(pairs((2, "superseded")))
    table.replace(pairs(*rows))
    assert_results_equal(
        spark.newSession().sql(table.query()),
        pairs(*rows).selectExpr("*", "int(key div 10) AS part"),
    )
