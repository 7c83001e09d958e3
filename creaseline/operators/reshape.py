"""Helpers to project, union, unpivot and aggregate DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from creaseline.functions.expressions import all_not_null, named_exprs, quote_identifier


def project_rename(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select only ``columns``, a mapping of output names to SQL expressions."""
    return rows.selectExpr(
        *(
            f"{expression} AS {quote_identifier(name)}"
            for name, expression in columns.items()
        )
    )


def filter_not_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null."""
    return rows.filter(all_not_null(columns))


def distinct_rows(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the distinct combinations of the given columns, treating nulls as equal."""
    return rows.selectExpr(*map(quote_identifier, columns)).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_groups(
    rows: DataFrame,
    names: Sequence[str],
    groups: Iterable[Sequence[str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and expression group, in a single pass.

    Each group supplies one value for each of ``names``; the ``keep`` columns are repeated.
    """
    structs = (
        "struct("
        + ", ".join(
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in zip(names, group, strict=True)
        )
        + ")"
        for group in groups
    )
    return rows.selectExpr(
        *map(quote_identifier, keep), f"inline(array({', '.join(structs)}))"
    )


def max_by_key(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's maximum non-null value per key, dropping rows with a null in any key column.

    The result does not depend on row order, and partial aggregation merges duplicates before the shuffle.
    """
    valid_rows = filter_not_null(rows, key)
    if not columns:
        return distinct_rows(valid_rows, key)
    return valid_rows.groupBy(*map(quote_identifier, key)).agg(
        *named_exprs(
            **{column: f"max({quote_identifier(column)})" for column in columns}
        )
    )


def deduplicate_and_max_by_key(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate before applying :func:`max_by_key`, which is faster when keys have many duplicate rows.

    Spark uses a sort aggregate for the maximum of a string, so a hash aggregate reduces the input first.
    The filter is always true; it keeps the optimizer from dropping that step as redundant.
    """
    deduplicated = (
        rows.groupBy(*map(quote_identifier, [*key, *columns]))
        .agg(*named_exprs(_rows="count(*)"))
        .filter("_rows > 0")
    )
    return max_by_key(deduplicated, key, columns)


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between ``before`` and ``after``."""
    signed = before.selectExpr("*", "-1 AS _sign").unionByName(
        after.selectExpr("*", "1 AS _sign")
    )
    count_diffs = signed.groupBy(*map(quote_identifier, before.columns)).agg(
        *named_exprs(_balance="sum(_sign)")
    )
    return count_diffs.filter("_balance != 0").drop("_balance")


def date_bounds(rows: DataFrame, date_expr: str) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date``, both null if there are no dates."""
    return rows.agg(
        *named_exprs(first_date=f"min({date_expr})", last_date=f"max({date_expr})")
    )


def date_spine(rows: DataFrame, date_expr: str) -> DataFrame:
    """Generate one ``full_date`` row per day from the earliest date to the latest, inclusive."""
    return date_bounds(rows, date_expr).selectExpr(
        "explode(sequence(first_date, last_date)) AS full_date"
    )
