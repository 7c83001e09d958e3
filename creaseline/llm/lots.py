"""Skew handling for hash partitioning, for when many rows share the same hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from creaseline.operators.joins import bitmap_filter
from creaseline.sources.scratch import materialize


def split_skewed_buckets(
    df: DataFrame, weight: Column, max_weight: int
) -> tuple[DataFrame, int]:
    """Salt the ``lot`` key of multi-row buckets that exceed ``max_weight``. Return all rows and their total weight.

    Only keys and their partial sums are shuffled. Salted keys are materialized so they are stable across task
    retries. Bitmap filter false positives may cause a few other rows to be salted too; without skew, no key changes.
    """
    buckets = df.groupBy("lot").agg(
        F.sum(weight).alias("weight"), count("*").alias("count")
    )
    is_skewed = (col("count") > 1) & (col("weight") > max_weight)
    total_weight, has_skew = buckets.agg(F.sum("weight"), bool_or(is_skewed)).first()
    if has_skew:
        skewed_keys = materialize(buckets.filter(is_skewed).select("lot"))
        salted = bitmap_filter(df, skewed_keys).withColumn(
            "lot", xxhash64("lot", monotonically_increasing_id())
        )
        df = bitmap_filter(df, skewed_keys, invert=True).unionByName(
            materialize(salted)
        )
    return df, total_weight or 0
