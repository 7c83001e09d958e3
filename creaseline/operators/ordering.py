"""Running totals, row numbers and ranks that scale to groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creaseline.functions.expressions import (
    quote_identifiers,
    named_exprs,
    quote_identifier,
)
from creaseline.operators.joins import choose_join_strategy, join_null_safe
from creaseline.session import get_group_limit
from creaseline.sources.scratch import materialize


def scan_in_order(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums (``totals``) and lagged values (``previous``) within each group.

    Both map new column names to expressions; the ``totals`` expressions must not be null. Rows are
    sorted by the ``order`` columns, ascending with nulls first.

    Uses a plain window if every group fits in a task. Otherwise the rows are range-partitioned,
    the window is evaluated per partition, and one summary row per group and partition carries
    the values across partition boundaries.
    """
    rows = materialize(rows)
    scan = scan_large_groups if _has_oversized_group(rows, group) else scan_small_groups
    return scan(rows, group, order, totals, previous)


def scan_large_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute :func:`scan_in_order` with range partitioning, for groups known not to fit in a task."""
    totals, previous = totals or {}, previous or {}
    range_partitioned = rows.repartitionByRange(
        *map(quote_identifier, [*group, *order])
    )
    partitioned = materialize(
        range_partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )
    partition_key = [*group, "_slice"]
    local_scan = scan_small_groups(
        partitioned, partition_key, order, {**totals, "_nth": "1"}, previous
    )
    joined = join_null_safe(
        local_scan, _carried(partitioned, group, order, totals, previous), partition_key
    )
    return joined.select(
        *map(quote_identifier, rows.columns),
        *named_exprs(
            **{name: f"{name} + coalesce(_carried.{name}, 0)" for name in totals}
        ),
        *named_exprs(
            **{name: f"if(_nth = 1, _carried.{name}, {name})" for name in previous}
        ),
    )


def scan_small_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute :func:`scan_in_order` with a plain window, for groups known to fit in a task."""
    window = (
        f"PARTITION BY {quote_identifiers(group)} ORDER BY {quote_identifiers(order)}"
    )
    sums = {
        name: f"sum({expr}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        for name, expr in (totals or {}).items()
    }
    lags = {
        name: f"lag({expr}) OVER ({window})" for name, expr in (previous or {}).items()
    }
    return rows.select("*", *named_exprs(**sums, **lags))


def _has_oversized_group(rows: DataFrame, group: Sequence[str]) -> bool:
    limit = get_group_limit(rows.sparkSession)
    if rows.count() <= limit:
        return False
    return (
        not rows.groupBy(*map(quote_identifier, group))
        .agg(*named_exprs(_rows="count(*)"))
        .filter(f"_rows > {limit}")
        .isEmpty()
    )


def _carried(
    partitioned: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return each group's sum offsets and lag values from earlier partitions, at most one row per boundary."""
    partition_summaries = partitioned.groupBy(
        *map(quote_identifier, group), "_slice"
    ).agg(
        *named_exprs(**{name: f"sum({expr})" for name, expr in totals.items()}),
        *named_exprs(
            **{
                name: f"max_by({expr}, struct({quote_identifiers(order)}))"
                for name, expr in previous.items()
            }
        ),
    )
    window = f"PARTITION BY {quote_identifiers(group)} ORDER BY _slice"
    carry_exprs = [
        *(f"sum({name}) OVER ({window}) - {name} AS {name}" for name in totals),
        *(f"lag({name}) OVER ({window}) AS {name}" for name in [*previous, "_slice"]),
    ]
    carried = partition_summaries.selectExpr(
        *map(quote_identifier, group),
        "_slice",
        f"struct({', '.join(carry_exprs)}) AS _carried",
    )
    return carried.filter("_carried._slice IS NOT NULL")


def with_rank_counts(
    rows: DataFrame,
    group: Sequence[str],
    score_columns: Sequence[str],
    highest_first: bool = True,
) -> DataFrame:
    """Add ``rows_ahead``, the number of rows in the group with a strictly better score, and ``group_rows``.

    The window runs over a group's distinct scores rather than its rows, so it stays small even for
    large groups. ``rows`` is read twice and should be materialized.
    """
    direction = "DESC" if highest_first else "ASC"
    group_window = f"PARTITION BY {quote_identifiers(group)}"
    rank_window = f"{group_window} ORDER BY " + ", ".join(
        f"{quote_identifier(column)} {direction}" for column in score_columns
    )
    rank_counts = (
        rows.groupBy(*map(quote_identifier, [*group, *score_columns]))
        .agg(*named_exprs(_rows="count(*)"))
        .select(
            "*",
            *named_exprs(
                rows_ahead=f"sum(_rows) OVER ({rank_window}) - _rows",
                group_rows=f"sum(_rows) OVER ({group_window})",
            ),
        )
        .drop("_rows")
    )
    return choose_join_strategy(rows)(rows, rank_counts, [*group, *score_columns])
