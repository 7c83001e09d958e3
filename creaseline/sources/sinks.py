"""Sinks for publishing results: temporary view, overwrite, append and upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from creaseline.operators.joins import exclude_existing_keys, join_selective
from creaseline.sources.scratch import materialize, scratch_scope
from creaseline.sources.table import Table


def publish_view(rows: DataFrame, view_name: str) -> DataFrame:
    """Register the rows as a temporary view, which is recomputed on each read."""
    rows.createOrReplaceTempView(view_name)
    return rows.sparkSession.table(view_name)


def write_table(rows: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table and return its stored contents."""
    table.replace(rows)
    return table.read()


def filter_new_rows(
    rows: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table, or all rows if the table does not exist yet."""
    return (
        exclude_existing_keys(rows, table.read(), key_columns)
        if table.exists()
        else rows
    )


def append_new_keys(
    rows: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataFrame:
    """Append the rows whose key is not yet stored, without deduplicating them, and return the table.

    Existing rows are never updated. Key comparison is null-safe, so loads are idempotent.
    """
    with scratch_scope(table.spark):
        table.append(
            filter_new_rows(materialize(rows), table, key_columns)
            if table.exists()
            else rows
        )
    return table.read()


def merge_on_key(
    rows: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    within: Column | None = None,
) -> DataFrame:
    """Upsert the rows, replacing all existing rows with a matching key in any partition, and return the table.

    Only affected partitions are rewritten. ``rows`` is read several times and should be materialized.
    ``within`` is a predicate that must hold for all rows with these keys; it lets the lookup skip files.
    """
    keys_df = rows.select(*key_columns)
    existing_df = table.read()
    matched_df = join_selective(
        existing_df if within is None else existing_df.filter(within),
        keys_df,
        key_columns,
        "left_semi",
    )
    partitions = table.partitions_of(matched_df.unionByName(rows))
    table.replace_partitions(
        join_selective(
            table.read(partitions), keys_df, key_columns, "left_anti"
        ).unionByName(rows),
        partitions,
    )
    return table.read()
