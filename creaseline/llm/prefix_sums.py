"""Global prefix sums computed without moving the whole table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from creaseline.sources.scratch import Materializer, materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    keep: Materializer = materialize,
) -> DataFrame:
    """Add an inclusive prefix sum for each entry in ``values``, named by its key, and a ``totals`` struct of grand totals.

    Rows are range-partitioned and materialized so that partition boundaries stay stable across task retries.
    Each partition is summed independently. Only the subtotals, one row per partition, go through a single task
    and are broadcast.
    """
    partitioned = keep(
        df.repartitionByRange(*order_by).withColumn("partition", spark_partition_id())
    )
    subtotals = partitioned.groupBy("partition").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_window = Window.orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "partition",
        struct(
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in values
            )
        ).alias("before"),
        struct(*(F.sum(name).over(full_window).alias(name) for name in values)).alias(
            "totals"
        ),
    )
    running_window = (
        Window.partitionBy("partition")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: col("before")[name] + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(broadcast(offsets), "partition")
        .withColumns(prefix_sums)
        .drop("partition", "before")
    )
