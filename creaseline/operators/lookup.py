"""Lookups that resolve natural keys to the ids of role-playing dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode_outer, expr

from creaseline.functions.expressions import named_exprs, quote_identifier
from creaseline.operators.joins import (
    can_broadcast_each,
    can_hash_join,
    join_selective,
    choose_join_strategy,
    join_salted,
)
from creaseline.operators.reshape import union_all
from creaseline.sources.scratch import materialize

PAGE_ROWS = 1000


@dataclass(frozen=True)
class Lookup:
    """A dimension of (``key``, ``id``) rows, and a mapping from each output column to its lookup key expression.

    Equivalent to one left join per role: an unmatched key gives null, and a duplicate dimension key duplicates the row.
    """

    members: DataFrame
    roles: Mapping[str, str]


def join_roles(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Add dimension ids with one join per role. Best for small inputs or broadcast dimensions."""
    for lookup in lookups:
        for role, key in lookup.roles.items():
            members = lookup.members.selectExpr(f"key AS _{role}", f"id AS {role}")
            df = df.join(members, expr(f"{key} = _{role}"), "left")
    return df.drop(*(f"_{role}" for lookup in lookups for role in lookup.roles))


def attach_ids(df: DataFrame, lookups: Sequence[Lookup], locality: str) -> DataFrame:
    """Add dimension ids to a large table, shuffling it at most once regardless of the number of roles.

    Small dimensions are broadcast. The rest use :func:`_join_by_page`, which is fastest
    when rows with the same ``locality`` value reference the same few keys.
    """
    broadcast_flags = can_broadcast_each(*(lookup.members for lookup in lookups))
    broadcast_lookups = [
        replace(lookup, members=broadcast(lookup.members))
        for lookup, can_broadcast in zip(lookups, broadcast_flags)
        if can_broadcast
    ]
    large_lookups = [
        lookup
        for lookup, can_broadcast in zip(lookups, broadcast_flags)
        if not can_broadcast
    ]
    return join_roles(
        _join_by_page(df, large_lookups, locality) if large_lookups else df,
        *broadcast_lookups,
    )


def _join_by_page(df: DataFrame, lookups: Sequence[Lookup], locality: str) -> DataFrame:
    """Look up the distinct keys of each page (batch of rows), then join one small key-to-ids map to each page.

    Only the distinct keys are joined to the dimensions, so neither a hot dimension key nor a mostly
    null role skews the shuffle of the wide rows. Only duplicate rows can make a page oversized.
    """
    key_exprs = {
        role: f"concat('{index}:', {key})"
        for index, lookup in enumerate(lookups)
        for role, key in lookup.roles.items()
    }
    members = union_all(
        lookup.members.selectExpr(f"concat('{index}:', key) AS key", "id")
        for index, lookup in enumerate(lookups)
    )
    all_keys = ", ".join(key_exprs.values())
    paged_df = _with_page(df, locality, spread=f"xxhash64({all_keys})")
    page_key_counts = materialize(
        paged_df.selectExpr("_page", f"explode(array({all_keys})) AS key")
        .groupBy("_page", "key")
        .count()
    )
    page_row_counts = page_key_counts.groupBy("_page").agg(
        *named_exprs(count=f"sum(count) div {len(key_exprs)}")
    )
    non_null_keys = page_key_counts.filter("key IS NOT NULL")
    id_maps = materialize(
        choose_join_strategy(page_key_counts)(
            non_null_keys,
            members.groupBy("key").agg(*named_exprs(ids="collect_list(id)")),
            ["key"],
            "inner",
        )
        .groupBy("_page")
        .agg(*named_exprs(_ids="map_from_entries(collect_list(struct(key, ids)))"))
    )
    resolved_df = join_salted(
        paged_df,
        id_maps,
        ["_page"],
        counts=page_row_counts,
        hashed=can_hash_join(id_maps),
    ).selectExpr(
        *map(quote_identifier, df.columns),
        *(f"try_element_at(_ids, {key}) AS {role}" for role, key in key_exprs.items()),
    )
    for role in key_exprs:
        resolved_df = resolved_df.withColumn(role, explode_outer(role))
    return resolved_df


def _with_page(df: DataFrame, locality: str, spread: str) -> DataFrame:
    """Add a ``_page`` id per locality value, splitting values with over ``PAGE_ROWS`` rows by the ``spread`` hash."""
    page_counts = df.groupBy(locality).agg(
        *named_exprs(_pages=f"ceil(count(*) / {PAGE_ROWS})")
    )
    oversized_groups = materialize(page_counts.filter("_pages > 1"))
    page_expr = f"xxhash64({quote_identifier(locality)}, if(_pages IS NULL, 0, pmod({spread}, _pages)))"
    return (
        join_selective(df, oversized_groups, [locality], "left")
        .selectExpr("*", f"{page_expr} AS _page")
        .drop("_pages")
    )
