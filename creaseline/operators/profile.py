"""Column statistics and value conflicts for wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StringType

from creaseline.functions.expressions import (
    string_literal,
    named_exprs,
    quote_identifier,
)
from creaseline.operators.checks import find_duplicate_keys
from creaseline.operators.joins import join_null_safe
from creaseline.operators.reshape import filter_not_null, union_all, unpivot_groups
from creaseline.sources.scratch import materialize

# 2**14 registers keep the standard error of a distinct count below 1%.
SKETCH_PRECISION = 14


def distinct_sketch(*exprs: str) -> str:
    """Return a SQL aggregate that builds a mergeable HyperLogLog sketch of the value combinations.

    Values are hashed first because the sketch accepts only one input and would skip empty strings.
    """
    return f"hll_sketch_agg(xxhash64({', '.join(exprs)}), {SKETCH_PRECISION})"


def profile_columns(df: DataFrame, column_groups: Sequence[Sequence[str]]) -> DataFrame:
    """Compute null count, range, max length and approximate distinct count of string, integer and boolean columns.

    ``column_groups`` groups columns whose values repeat together. Each group is pre-aggregated to
    its distinct combinations before it is unpivoted, which saves most of the work.
    """
    value_counts = union_all(
        _unpivot_value_counts(df, columns) for columns in column_groups
    )
    return value_counts.groupBy("column_name").agg(
        *named_exprs(
            row_count="sum(_rows)",
            null_count="sum(if(text IS NULL, _rows, 0))",
            min_value="coalesce(string(min(number)), min(text))",
            max_value="coalesce(string(max(number)), max(text))",
            max_length="max(length)",
            approx_distinct=f"hll_sketch_estimate({distinct_sketch('text')} FILTER (WHERE text IS NOT NULL))",
        )
    )


def _unpivot_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per value combination and column. A zero-count null row ensures empty tables are profiled."""
    value_counts = df.groupBy(*map(quote_identifier, columns)).agg(
        *named_exprs(_rows="count(*)")
    )
    types = {field.name: field.dataType for field in df.schema}
    column_exprs = [
        (
            string_literal(column),
            f"string({quote_identifier(column)})",
            f"bigint({quote_identifier(column) if isinstance(types[column], IntegralType) else 'NULL'})",
            (
                f"length({quote_identifier(column)})"
                if isinstance(types[column], StringType)
                else "int(NULL)"
            ),
        )
        for column in columns
    ]
    padded = union_all([value_counts, df.sparkSession.sql("SELECT 0L AS _rows")])
    return unpivot_groups(
        padded,
        ["column_name", "text", "number", "length"],
        column_exprs,
        keep=["_rows"],
    )


def find_conflicting_values(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find columns that have more than one value per key, and report the most frequent value.

    Null counts as a value. Ties are broken by ascending string order, with nulls last.
    """
    quoted_keys = list(map(quote_identifier, key))
    by_version = filter_not_null(df, key).groupBy(
        *quoted_keys, *map(quote_identifier, columns)
    )
    versions = materialize(by_version.agg(*named_exprs(_rows="count(*)")))
    conflicts = join_null_safe(
        versions, find_duplicate_keys(versions, key), key, "left_semi"
    )
    column_exprs = [
        (string_literal(column), f"string({quote_identifier(column)})")
        for column in columns
    ]
    mode_expr = "min(struct(-_rows, value IS NULL, value))"
    return (
        unpivot_groups(
            conflicts, ["column_name", "value"], column_exprs, keep=[*key, "_rows"]
        )
        .groupBy(*quoted_keys, "column_name", "value")
        .agg(*named_exprs(_rows="sum(_rows)"))
        .groupBy(*quoted_keys, "column_name")
        .agg(
            *named_exprs(
                distinct_values="count(*)",
                majority_value=f"{mode_expr}.value",
                majority_rows="max(_rows)",
                key_rows="sum(_rows)",
            )
        )
        .filter("distinct_values > 1")
    )
