"""Data quality checks for any table. Each returns the violating rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creaseline.functions.expressions import (
    all_not_null,
    quote_identifiers,
    string_literal,
    named_exprs,
    quote_identifier,
    total,
)
from creaseline.operators.joins import join_null_safe, bitmap_filter
from creaseline.operators.reshape import filter_not_null, union_all, unpivot_groups


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, ignoring keys that contain a null."""
    key_counts = (
        filter_not_null(df, key)
        .groupBy(*map(quote_identifier, key))
        .agg(*named_exprs(_copies="count(*)"))
    )
    return key_counts.filter("_copies > 1").drop("_copies")


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys, distinguishing exact duplicates from conflicting versions.

    ``n_records`` is the row count per key and ``n_versions`` the distinct row count, so 1 means exact duplicates.
    :func:`find_duplicate_keys` runs on the key columns first, so only candidate duplicates are shuffled as full rows.
    """
    return (
        bitmap_filter(filter_not_null(df, key), find_duplicate_keys(df, key))
        .groupBy(*map(quote_identifier, df.columns))
        .agg(*named_exprs(_copies="count(*)"))
        .groupBy(*map(quote_identifier, key))
        .agg(*named_exprs(n_records="sum(_copies)", n_versions="count(*)"))
        .filter("n_records > 1")
    )


def check_not_null(
    df: DataFrame, columns: Sequence[str], identify_by: Sequence[str]
) -> DataFrame:
    """Return one row per null in a checked column, with its ``column_name`` and the ``identify_by`` columns."""
    null_column_exprs = ", ".join(
        f"if({quote_identifier(column)} IS NULL, {string_literal(column)}, NULL)"
        for column in columns
    )
    return (
        df.filter(f"NOT {all_not_null(columns)}")
        .selectExpr(
            f"explode(array({null_column_exprs})) AS column_name",
            *map(quote_identifier, identify_by),
        )
        .filter("column_name IS NOT NULL")
    )


def check_foreign_keys(
    df: DataFrame, foreign_keys: Mapping[str, str], targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each foreign key value missing from its ``target``, as a string, with its row count.

    ``foreign_keys`` maps each checked column to a target name, and ``targets`` maps each name to a
    single-column DataFrame of keys. Null foreign keys are valid. All columns are checked in one pass.
    """
    unpivot_exprs = [
        (
            string_literal(target),
            string_literal(column),
            f"string({quote_identifier(column)})",
        )
        for column, target in foreign_keys.items()
    ]
    references = filter_not_null(
        unpivot_groups(df, ["target", "column_name", "missing_key"], unpivot_exprs),
        ["missing_key"],
    )
    target_keys = union_all(
        keys.select(
            *named_exprs(
                target=string_literal(target),
                missing_key=f"string({quote_identifiers(keys.columns)})",
            )
        )
        for target, keys in targets.items()
    )
    reference_counts = references.groupBy(*references.columns).agg(
        *named_exprs(n_records="count(*)")
    )
    return join_null_safe(
        reference_counts, target_keys, target_keys.columns, "left_anti"
    )


def count_key_failures(
    df: DataFrame, column: str, key_parts: Sequence[str] = ()
) -> DataFrame:
    """Return one row counting the column's duplicated values (``unique``) and null rows (``not_null``).

    If given, ``key_parts`` are grouped on instead of the column, and must map to it one-to-one.
    """
    grouped = df.groupBy(
        *map(quote_identifier, key_parts or [column]),
        *named_exprs(_is_missing=f"{quote_identifier(column)} IS NULL"),
    )
    return grouped.agg(*named_exprs(_copies="count(*)")).agg(
        *named_exprs(
            unique="count_if(NOT _is_missing AND _copies > 1)",
            not_null=total("if(_is_missing, _copies, 0)"),
        )
    )
