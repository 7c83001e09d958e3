"""Split an ordered corpus into contiguous shards of nearly equal size.

A row's global byte offset is the total size of the preceding partitions plus a running sum within its own.
The corpus is split into equal byte ranges, and each row is assigned to the range containing its midpoint. A shard
therefore deviates from its target size by less than the size of the largest row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from creaseline.llm.columns import column, null_to_empty, unpack_row, pack_row
from creaseline.llm.lots import split_skewed_buckets
from creaseline.llm.prefix_sums import with_prefix_sums
from creaseline.session import get_group_limit


def text_size(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one separator byte. Null text is treated as empty."""
    return octet_length(null_to_empty(column(text_column))).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and ``slot`` and ``byte_offset`` in that shard (gapless from 0).

    ``size`` defaults to :func:`text_size`; nulls and values below 1 count as 1. Rows are sorted by ``order_by``
    with nulls first, and ties are broken by a hash of the whole row. Duplicate rows each get their own slot.
    Rows are never split, so a shard can be empty if there are fewer rows than shards or one row spans its range.
    Input columns with any of the four output names are overwritten, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    sized = df.select(
        struct(*map(column, order_by)).alias("rank"),
        greatest((text_size() if size is None else size).cast("long"), lit(1)).alias(
            "size"
        ),
        pack_row(df),
    ).withColumn("lot", xxhash64(col("row").cast("string")))
    bucketed, _ = split_skewed_buckets(sized, lit(1), get_group_limit(df.sparkSession))
    cumulative = with_prefix_sums(
        bucketed,
        ["rank", "lot"],
        {"bytes_through": col("size"), "rows_through": lit(1)},
    )
    sharded = cumulative.selectExpr(
        "*",
        "bytes_through - size AS bytes_before",
        f"int(CAST(2 * bytes_through - size AS DECIMAL(20)) * {n_shards} div (2 * totals.bytes_through)) AS shard",
    )
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rows_through").alias("first_row"),
        F.min("bytes_before").alias("first_byte"),
    )
    return unpack_row(
        sharded.join(broadcast(shard_starts), "shard"),
        size=col("size"),
        shard=col("shard"),
        slot=col("rows_through") - col("first_row"),
        byte_offset=col("bytes_before") - col("first_byte"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard to ``shard=<n>`` in a new directory. Reading its files in name order yields slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
