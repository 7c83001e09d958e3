"""Partitioning and clustering layouts for the larger warehouse tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from creaseline.functions.dates import time_bucket_index
from creaseline.models.facts import DELIVERY_KEY
from creaseline.session import get_sort_limit

# Partition for rows whose partition expression is null, and for all rows of an unpartitioned table.
DEFAULT_PARTITION = -(2**31)

_KEYS_PER_PERIOD = {"day": 1, "month": 100, "year": 10000}
_PLAYING_ORDER = (
    "match_id",
    "batting_team_id",
    "innings",
    "over_in_innings",
    "delivery_in_over",
)


@dataclass(frozen=True)
class PartitionLayout:
    """A table's directory partitioning and sort order within files.

    ``partition`` is a low-cardinality integer expression, such as a month, and is stored as the
    partition ``column``. Rows with the same ``split_by`` value go to one file unless there are too
    many for a single task, and each file is sorted by the ``cluster_by`` columns.

    ``derived`` holds (column, expression) pairs for columns that can always be recomputed from others. They are
    computed last to keep them out of shuffles and sorts. ``compression`` overrides the session's codec.
    """

    partition: str
    column: str = "part"
    cluster_by: Sequence[str] = ()
    split_by: str = "0"
    derived: Sequence[tuple[str, str]] = ()
    compression: str | None = None

    @property
    def part(self) -> str:
        """The aliased SQL expression that computes the partition column."""
        return f"{self._value} AS {self.column}"

    @property
    def invariant(self) -> str:
        """A predicate that holds for every stored row. Applying it lets Spark prune partitions on date or match filters."""
        return f"{self.column} = {self._value}"

    def arrange(self, df: DataFrame, sizing_df: DataFrame | None = None) -> DataFrame:
        """Repartition so that rows for the same output file are colocated.

        Spark sizes tasks by shuffle bytes, but sorting deliveries takes over 10x as much memory, causing spills.
        If given, ``sizing_df`` is used to range-partition the rows so that each task can sort in memory. It should be
        cheap to count and have about the same row count as ``df`` per value of the first ``cluster_by`` column.
        Range boundaries fall between those values, unless a single value has too many rows for one task.
        """
        if (
            sizing_df is not None
            and self.cluster_by
            and self.cluster_by[0] in sizing_df.columns
        ):
            group_counts_df = sizing_df.groupBy(self.cluster_by[0]).count()
            sort_limit = get_sort_limit(df.sparkSession)
            total_rows, max_group_rows = group_counts_df.selectExpr(
                "nvl(sum(count), 0)", "max(count)"
            ).first()
            if total_rows > sort_limit:
                num_tasks = max(
                    ceil(total_rows / sort_limit),
                    df.sparkSession.sparkContext.defaultParallelism,
                )
                range_columns = (
                    self.cluster_by[:1]
                    if max_group_rows <= sort_limit
                    else [*self.cluster_by, spark_partition_id()]
                )
                return self.derive(
                    df.repartitionByRange(num_tasks, expr(self._value), *range_columns)
                )
        rebalanced_df = df.selectExpr(
            "*", self.part, f"{self.split_by} AS _split"
        ).hint("rebalance", self.column, "_split")
        return self.derive(rebalanced_df.drop(self.column, "_split"))

    def derive(self, df: DataFrame) -> DataFrame:
        """Recompute the ``derived`` columns so that Spark can prune them from all upstream stages."""
        return df.withColumns(
            {
                name: expr(expression)
                for name, expression in self.derived
                if name in df.columns
            }
        )

    @property
    def _value(self) -> str:
        return f"coalesce(int({self.partition}), {DEFAULT_PARTITION})"


def by_match_date(period: str = "month") -> PartitionLayout:
    """Partition fact rows by ``match_day``, ``match_month`` or ``match_year``: an integer yyyyMMdd, yyyyMM or yyyy.

    Deliveries are clustered by match and batting team, in playing order. The hash key accounts for most of
    the fact table's size, so it is kept out of shuffles and stored with a codec that compresses hex strings.
    """
    if period not in _KEYS_PER_PERIOD:
        raise ValueError(
            f"period must be one of {sorted(_KEYS_PER_PERIOD)}, not {period!r}"
        )
    partition_expr = f"match_date_key div {_KEYS_PER_PERIOD[period]}"
    derived_columns = (("delivery_key", DELIVERY_KEY),)
    return PartitionLayout(
        partition_expr,
        f"match_{period}",
        _PLAYING_ORDER,
        "match_id div 4096",
        derived_columns,
        compression="zstd",
    )


def by_match_block(
    matches: int = 1024, num_partitions: int = 4096, files: int = 1
) -> PartitionLayout:
    """Partition by blocks of consecutive match ids, assigned round-robin to a fixed number of partitions.

    Concurrent matches have nearby ids, so an update reads few partitions. Up to
    ``files`` tasks write each partition in parallel, or more if it is large.
    """
    return PartitionLayout(
        f"pmod(match_id div {matches}, {num_partitions})",
        "match_block",
        split_by=f"pmod(match_id, {files})",
    )


MATCH_BLOCK_LAYOUT = by_match_block()
MATCH_MONTH_LAYOUT = by_match_date()


def by_hash(column: str, num_partitions: int) -> PartitionLayout:
    """Hash-partition rows by one column."""
    return PartitionLayout(f"pmod(xxhash64({column}), {num_partitions})", "bucket")


def by_time(
    column: str, bucket_duration: timedelta, num_partitions: int = 4096
) -> PartitionLayout:
    """Partition by time buckets of a timestamp column, assigned round-robin to a fixed number of partitions."""
    return PartitionLayout(
        f"pmod({time_bucket_index(column, bucket_duration)}, {num_partitions})",
        "time_span",
    )
