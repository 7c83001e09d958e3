"""Null-safe joins, and join strategies that broadcast only DataFrames of known size."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, monotonically_increasing_id
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    TimestampType,
)

from creaseline.functions.expressions import (
    null_safe_sum,
    quote_identifiers,
    named_exprs,
    quote_identifier,
)
from creaseline.functions.keys import bitmap_bit, bitmap_bucket, row_digest
from creaseline.operators.reshape import union_all
from creaseline.session import get_broadcast_limit, get_group_limit
from creaseline.sources.scratch import Materializer, materialize

LeftJoinType = Literal["inner", "left", "left_semi", "left_anti"]
# Called with the left DataFrame, the right DataFrame, the join key and optionally the join type.
JoinFunction = Callable[..., DataFrame]

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_ROW_BYTES, _FIELD_BYTES = 16, 8
_MAX_HOT_KEYS = 100_000


def can_broadcast_each(*dfs: DataFrame) -> list[bool]:
    """Return whether each DataFrame is small enough to broadcast, measuring all of them in one job.

    Spark's own estimate is based on file sizes, which understate the well-compressed deliveries data
    by about 100x, so the size is computed from the rows instead.
    """
    row_sizes = union_all(
        df.selectExpr(f"{index} AS side", f"{_row_size_expr(df)} AS bytes")
        for index, df in enumerate(dfs)
    )
    total_sizes = row_sizes.selectExpr(
        *(f"sum(bytes) FILTER (WHERE side = {index})" for index in range(len(dfs)))
    ).first()
    limit = get_broadcast_limit(row_sizes.sparkSession)
    return [(size or 0) <= limit for size in total_sizes]


def can_hash_join(df: DataFrame) -> bool:
    """Return whether the average size per shuffle partition is within the broadcast limit. Assumes unique keys."""
    spark = df.sparkSession
    size = df.selectExpr(f"sum({_row_size_expr(df)})").first()[0]
    return (size or 0) <= get_broadcast_limit(spark) * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def _row_size_expr(rows: DataFrame) -> str:
    variable_width_columns = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    fixed_bytes = _ROW_BYTES + _FIELD_BYTES * len(rows.columns)
    return null_safe_sum(
        str(fixed_bytes),
        *(
            f"octet_length(CAST({quote_identifier(name)} AS STRING))"
            for name in variable_width_columns
        ),
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that scales with the deliveries, regardless of Spark's size estimate."""
    return df.hint("merge")


def hint_by_size(df: DataFrame) -> DataFrame:
    """Measure a DataFrame and hint a broadcast join if it is small enough, otherwise a sort-merge join."""
    return hint_each_by_size(df)[0]


def hint_each_by_size(*dfs: DataFrame) -> list[DataFrame]:
    """Hint each DataFrame as in :func:`hint_by_size`, measuring all of them in one job."""
    return [
        broadcast(df) if can_broadcast else never_broadcast(df)
        for df, can_broadcast in zip(dfs, can_broadcast_each(*dfs))
    ]


def join_null_safe(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns from ``rows``.

    Also use this to join rows to their own group aggregates. It always reshuffles ``other``, which
    adaptive query execution (AQE) requires in order to split a hot key of ``rows`` across tasks.
    """
    key_aliases = {column: f"_other_{index}" for index, column in enumerate(key)}
    condition = " AND ".join(
        f"{quote_identifier(column)} <=> {alias}"
        for column, alias in key_aliases.items()
    )
    return rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def join_shuffled(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: LeftJoinType = "left",
    hashed: bool = False,
) -> DataFrame:
    """Run a null-safe shuffle join, for ``rows`` known to have no hot keys.

    Set ``hashed`` to use a shuffle hash join when ``other`` passes :func:`can_hash_join`. This avoids
    sorting ``rows``, so they never spill.
    """
    return join_null_safe(
        rows, other.hint("shuffle_hash") if hashed else never_broadcast(other), key, how
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: LeftJoinType = "left",
    counts: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Run a null-safe shuffle join, finding the hot keys of ``rows`` by row count and salting them across tasks.

    AQE detects skew by byte size, so it misses duplicate rows, which compress to almost nothing.
    The hot key list is broadcast, so it is capped at the ``_MAX_HOT_KEYS`` most frequent. Any other key has
    under 1/100,000 of the rows and is joined unsalted. To reuse existing row counts, pass ``counts`` with
    the key columns and a ``count`` column. See :func:`join_shuffled` for ``hashed``.
    """
    hot_keys = _find_hot_keys(
        rows.groupBy(*map(quote_identifier, key)).count() if counts is None else counts,
        key,
    )
    if hot_keys.isEmpty():
        return join_shuffled(rows, other, key, how, hashed)
    return join_shuffled(
        _salt_skewed_side(rows, hot_keys, key),
        _replicate_for_salts(other, hot_keys, key),
        [*key, "_salt"],
        how,
        hashed,
    ).drop("_salt")


def prepare_salted_join(
    materialized_df: DataFrame, key: Sequence[str], keep: Materializer
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins to a materialized table, salting its hot keys once for reuse in a loop."""
    if materialized_df.count() > get_group_limit(materialized_df.sparkSession):
        hot_keys = _find_hot_keys(
            materialized_df.groupBy(*map(quote_identifier, key)).count(), key, keep
        )
        if not hot_keys.isEmpty():
            salted_df = keep(_salt_skewed_side(materialized_df, hot_keys, key))
            return (
                lambda other: _replicate_for_salts(other, hot_keys, key)
                .join(salted_df, [*key, "_salt"])
                .drop("_salt")
            )
    return lambda other: other.join(materialized_df, list(key))


def _find_hot_keys(
    counts: DataFrame, key: Sequence[str], keep: Materializer = materialize
) -> DataFrame:
    """Return the keys with too many rows for one task, each with its number of salt buckets as ``_shares``."""
    salt_counts = counts.selectExpr(
        *map(quote_identifier, key),
        f"ceil(count / {get_group_limit(counts.sparkSession)}) AS _shares",
    )
    return keep(
        salt_counts.filter("_shares > 1").orderBy(desc("_shares")).limit(_MAX_HOT_KEYS)
    )


def _salt_skewed_side(
    rows: DataFrame, hot_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    return _with_salt(
        _with_row_id(rows), hot_keys, key, "pmod(xxhash64(_number), nvl(_shares, 1))"
    ).drop("_number")


def _replicate_for_salts(
    other: DataFrame, hot_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    return _with_salt(other, hot_keys, key, "explode(sequence(0, nvl(_shares, 1) - 1))")


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key: Sequence[str], salt_expr: str
) -> DataFrame:
    return (
        join_null_safe(df, broadcast(hot_keys), key)
        .select("*", *named_exprs(_salt=salt_expr))
        .drop("_shares")
    )


def _with_row_id(rows: DataFrame) -> DataFrame:
    """Add a row id, ``_number``, unique even among duplicates. Sorting first keeps it stable across task retries."""
    sorted_df = rows.sortWithinPartitions(
        F.expr(f"xxhash64(string(struct({quote_identifiers(rows.columns)})))")
    )
    return sorted_df.withColumn("_number", monotonically_increasing_id())


def choose_join_strategy(materialized_df: DataFrame) -> JoinFunction:
    """Choose the join for a materialized table and its subsets: salted, unless it is too small to have hot keys.

    Call this once before a loop, so that small tables skip the key count on every iteration.
    """
    return (
        join_salted
        if materialized_df.count() > get_group_limit(materialized_df.sparkSession)
        else join_null_safe
    )


def join_broadcast_or_salted(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: LeftJoinType = "left"
) -> DataFrame:
    """Run a null-safe join, broadcasting ``other`` if it is small enough and otherwise salting the hot keys of ``rows``."""
    if all(can_broadcast_each(other)):
        return join_null_safe(rows, broadcast(other), key, how)
    return join_salted(rows, other, key, how)


def bitmap_filter(rows: DataFrame, keys: DataFrame, invert: bool = False) -> DataFrame:
    """Return the rows that match ``keys`` plus some false positives, or all remaining rows if ``invert`` is set.

    The rows are not shuffled: the keys are hashed into a bitmap that never exceeds the broadcast
    limit. The false positive rate grows with the number of keys, so use this only as a prefilter
    before an exact operation.
    """
    num_buckets = max(
        get_broadcast_limit(rows.sparkSession) // (_ROW_BYTES + 2 * _FIELD_BYTES), 1
    )
    key_hash = f"xxhash64({quote_identifiers(keys.columns)})"
    bucket_expr = f"pmod(shiftright({key_hash}, 6), {num_buckets})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    column_types = dict(rows.dtypes)
    cast_keys = keys.selectExpr(
        *(
            f"try_cast({quote_identifier(name)} AS {column_types[name]}) AS {quote_identifier(name)}"
            for name in keys.columns
        )
    )
    bitmap = cast_keys.groupBy(*named_exprs(_word=bucket_expr)).agg(
        *named_exprs(_bits=f"bit_or({bit_mask})")
    )
    is_bit_set = F.expr(f"{bucket_expr} = _word AND (_bits & {bit_mask}) != 0")
    return rows.join(
        broadcast(bitmap), is_bit_set, "left_anti" if invert else "left_semi"
    )


def join_selective(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: LeftJoinType
) -> DataFrame:
    """Run a null-safe join in which only a small fraction of ``rows`` match, avoiding a shuffle of the rest.

    ``other`` is broadcast if it is small enough. Semi and anti joins on integer keys can also broadcast it as a
    packed bitmap, if that fits. Otherwise only the rows that pass :func:`bitmap_filter` are shuffled.
    ``other`` is read several times and should be materialized.
    """
    if all(can_broadcast_each(other)):
        return join_null_safe(rows, broadcast(other), key, how)
    if (
        how in ("left_semi", "left_anti")
        and _is_packable(rows, key)
        and _is_packable(other, key)
    ):
        bucket_exprs = bitmap_bucket(key)
        bit_mask = bitmap_bit(key)
        bitmap = materialize(
            other.groupBy(*named_exprs(**bucket_exprs)).agg(
                *named_exprs(_bits=f"bit_or({bit_mask})")
            )
        )
        if all(can_broadcast_each(bitmap)):
            bucket_condition = " AND ".join(
                f"{expr} <=> {name}" for name, expr in bucket_exprs.items()
            )
            return rows.join(
                broadcast(bitmap),
                F.expr(f"{bucket_condition} AND (_bits & {bit_mask}) != 0"),
                how,
            )
    return join_bitmap_filtered(rows, other, key, how)


def _is_packable(df: DataFrame, key: Sequence[str]) -> bool:
    return len(key) > 1 and all(
        isinstance(df.schema[column].dataType, IntegralType) for column in key[-2:]
    )


def join_bitmap_filtered(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: LeftJoinType
) -> DataFrame:
    """Run a null-safe salted join to the materialized ``other``, shuffling only rows that pass :func:`bitmap_filter`."""
    keys = other.selectExpr(*map(quote_identifier, key))
    right_df = never_broadcast(other if how in ("inner", "left") else keys.distinct())
    joined = choose_join_strategy(rows)(bitmap_filter(rows, keys), right_df, key, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else union_all([joined, bitmap_filter(rows, keys, invert=True)])
    )


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using null-safe equality.

    New keys are found from the key columns alone. Keys that share their first column, such as the balls of a
    match, are first compared by a 64-bit checksum, and only groups whose checksums differ are shuffled.
    """
    incoming_keys, existing_keys = (
        df.selectExpr(*map(quote_identifier, key)) for df in (rows, existing)
    )
    signed_keys = union_all(
        [
            incoming_keys.selectExpr("*", "1 AS _sign"),
            existing_keys.selectExpr("*", "-1 AS _sign"),
        ]
    )
    if len(key) > 1:
        digest = row_digest(key)
        digest_halves = {
            "_high": f"shiftright({digest}, 32)",
            "_low": f"shiftright(shiftleft({digest}, 32), 32)",
        }
        checksum_exprs = {
            name: f"sum(_sign * ({half}))" for name, half in digest_halves.items()
        }
        checksum_diffs = signed_keys.groupBy(quote_identifier(key[0])).agg(
            *named_exprs(**checksum_exprs, _offered="max(_sign) > 0")
        )
        signed_keys = bitmap_filter(
            signed_keys,
            checksum_diffs.filter("_offered AND (_high != 0 OR _low != 0)").select(
                quote_identifier(key[0])
            ),
        )
    min_signs = signed_keys.groupBy(*map(quote_identifier, key)).agg(
        *named_exprs(_sign="min(_sign)")
    )
    return join_selective(
        rows, materialize(min_signs.filter("_sign > 0").drop("_sign")), key, "left_semi"
    )
