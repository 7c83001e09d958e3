"""Skew-aware window operations within a match."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creaseline.functions.expressions import quote_identifiers, named_exprs
from creaseline.operators.joins import join_salted, bitmap_filter
from creaseline.operators.ordering import scan_large_groups, scan_small_groups
from creaseline.session import get_group_limit
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize

ORDER_IN_MATCH = BALL_KEY[1:]
ORDER_IN_INNINGS = BALL_KEY[2:]

Transform = Callable[[DataFrame], DataFrame]


class MatchWindows:
    """Window operations on a source's ball records or their aggregates, partitioned by match or a finer key.

    Skew is detected from row counts per match. A typical match has a few hundred rows and uses standard window
    functions. Matches above the per-task row limit use equivalent operators that distribute the work across tasks.
    """

    def __init__(self, raw: DataFrame):
        row_limit = get_group_limit(raw.sparkSession)
        self._oversized = None
        if raw.count() > row_limit:
            row_counts = raw.groupBy("match_id").count().dropna()
            oversized_ids = materialize(
                row_counts.filter(col("count") > row_limit).select("match_id")
            )
            self._oversized = None if oversized_ids.isEmpty() else oversized_ids

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by ``match_id`` to avoid later shuffles, unless any match is oversized."""
        return df.repartition("match_id") if self._oversized is None else df

    def running(
        self,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        **expressions: str,
    ) -> DataFrame:
        """Add a running total of each expression, including the current row. Values must not be null."""
        return self._scan(df, group=group, order=order, totals=expressions)

    def previous(
        self,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        **expressions: str,
    ) -> DataFrame:
        """Add each expression lagged by one row, or null for the first row of a group."""
        return self._scan(df, group=group, order=order, previous=expressions)

    def overall(
        self, df: DataFrame, group: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add each aggregate, computed over the row's entire group."""
        window_exprs = {
            name: f"{expr} OVER (PARTITION BY {quote_identifiers(group)})"
            for name, expr in aggregates.items()
        }
        return self._by_size(
            df,
            usual=lambda regular: regular.select("*", *named_exprs(**window_exprs)),
            spread=lambda skewed: join_salted(
                skewed, skewed.groupBy(*group).agg(*named_exprs(**aggregates)), group
            ),
        )

    def _scan(self, df: DataFrame, **scan_kwargs) -> DataFrame:
        return self._by_size(
            df,
            partial(scan_small_groups, **scan_kwargs),
            partial(scan_large_groups, **scan_kwargs),
        )

    def _by_size(self, df: DataFrame, usual: Transform, spread: Transform) -> DataFrame:
        if self._oversized is None:
            return usual(df)
        df = materialize(df)
        return usual(bitmap_filter(df, self._oversized, invert=True)).unionByName(
            spread(bitmap_filter(df, self._oversized))
        )
