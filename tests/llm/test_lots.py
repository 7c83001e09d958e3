from collections import Counter

from pyspark.sql.functions import col

from creaseline.llm.lots import split_skewed_buckets
from tests.compare import collect_sorted_rows
from tests.llm.support import table


def test_splits_skewed_bucket_without_losing_rows(spark):
    input_df = table(
        spark, [(7, 1)] * 300 + [(8, 2)] * 3 + [(9, 500)], "lot long, weight long"
    )
    rebalanced_df, total_weight = split_skewed_buckets(input_df, col("weight"), 100)
    actual = collect_sorted_rows(rebalanced_df)
    assert total_weight == 806 and Counter(weight for _, weight in actual) == {
        1: 300,
        2: 3,
        500: 1,
    }
    assert len({bucket for bucket, weight in actual if weight == 1}) == 300
    assert collect_sorted_rows(rebalanced_df) == actual


def test_buckets_are_unchanged_without_skew(spark):
    rows = [(8, 2), (8, 2), (9, 500)]
    rebalanced_df, total_weight = split_skewed_buckets(
        table(spark, rows, "lot long, weight long"), col("weight"), 100
    )
    assert (collect_sorted_rows(rebalanced_df), total_weight) == (rows, 504)
