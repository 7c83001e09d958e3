"""Exact sets of integer keys, packed into bitmaps of up to 64 adjacent keys per row.

A key has two or more columns, of which the last two are integers. Each row holds a :func:`bitmap_bucket` and a
``_bits`` mask of the keys present in that bucket. Denser keys need fewer rows. Keys containing a null are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from creaseline.functions.expressions import named_exprs, quote_identifier
from creaseline.functions.keys import bitmap_bit, bitmap_bucket
from creaseline.operators.checks import find_duplicate_keys
from creaseline.operators.joins import (
    can_broadcast_each,
    join_bitmap_filtered,
    never_broadcast,
    bitmap_filter,
)
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.scratch import materialize


def anti_join_packed_keys(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``. Keys containing a null never match.

    Only the keys common to both sides are materialized, as a bitmap that is broadcast if small enough. Otherwise
    the candidate rows are shuffled, pruned to the columns that each downstream query selects.
    """
    bucket_exprs = bitmap_bucket(key)
    left_bitmap = _pack_keys(df, key).withColumnRenamed("_bits", "_held")
    right_bitmap = _pack_keys(other, key)
    intersection = left_bitmap.join(
        never_broadcast(right_bitmap), list(bucket_exprs)
    ).selectExpr(*bucket_exprs, "_bits & _held AS _bits")
    shared_bitmap = materialize(intersection.filter("_bits != 0"))
    bucket_condition = " AND ".join(
        f"{expr} = {name}" for name, expr in bucket_exprs.items()
    )
    is_shared = F.expr(f"{bucket_condition} AND (_bits & {bitmap_bit(key)}) != 0")
    if all(can_broadcast_each(shared_bitmap)):
        return df.join(broadcast(shared_bitmap), is_shared, "left_anti")
    shared_keys = (
        other.selectExpr(*map(quote_identifier, key))
        .distinct()
        .join(never_broadcast(shared_bitmap), is_shared)
    )
    return join_bitmap_filtered(
        df,
        materialize(shared_keys.selectExpr(*map(quote_identifier, key))),
        key,
        "left_anti",
    )


def find_duplicate_integer_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run :func:`find_duplicate_keys` after prefiltering to bitmap buckets with more rows than set bits."""
    bucket_exprs = bitmap_bucket(key)
    keys = filter_not_null(df, key).select(
        *map(quote_identifier, key), *named_exprs(**bucket_exprs)
    )
    buckets = keys.groupBy(*bucket_exprs).agg(
        *named_exprs(_surplus=f"count(*) - bit_count(bit_or({bitmap_bit(key)}))")
    )
    return find_duplicate_keys(
        bitmap_filter(keys, buckets.filter("_surplus > 0").drop("_surplus")), key
    )


def _pack_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        filter_not_null(df, key)
        .groupBy(*named_exprs(**bitmap_bucket(key)))
        .agg(*named_exprs(_bits=f"bit_or({bitmap_bit(key)})"))
    )
