"""Exact k-nearest neighbours in a low-dimensional unit cube, without an all-pairs comparison."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from creaseline.functions.expressions import (
    quote_identifiers,
    named_exprs,
    quote_identifier,
)
from creaseline.operators.joins import join_null_safe
from creaseline.sources.scratch import materialize

# Number of locations on each side along the Z-order curve used to bound a location's search radius.
_Z_ORDER_WINDOW = 24
_MAX_GRID_LEVEL = 30


def find_nearest_neighbours(
    points: DataFrame, id_column: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as (``id_column``, ``position``, ``neighbour``, ``distance``).

    Coordinates must be in [0, 1]. Distance is Euclidean, and ties are broken by ``id_column``.

    Points with identical coordinates are grouped into one location. Adjacent locations on a Z-order curve
    give an upper bound on the search radius, which is then searched exhaustively on a grid with cells
    of similar width. Dense regions therefore use fine cells and sparse regions coarse cells.
    """
    dimensions = range(len(coordinates))
    point_locations = points.selectExpr(
        f"{quote_identifier(id_column)} AS name",
        f"array({quote_identifiers(coordinates)}) AS place",
    )
    locations = materialize(
        _with_radius(_group_by_location(point_locations, k + 1), dimensions, k + 1)
    )
    nearest = _first(
        _join_within_radius(locations, dimensions),
        k + 1,
        "place",
        "distance, neighbour",
    ).drop("position")
    candidates = join_null_safe(point_locations, nearest, ["place"], "inner")
    ranked = _first(
        candidates.filter("neighbour != name"), k, "name", "distance, neighbour"
    )
    return ranked.selectExpr(
        f"name AS {quote_identifier(id_column)}", "position", "neighbour", "distance"
    )


def _first(df: DataFrame, limit: int, partition_by: str, order_by: str) -> DataFrame:
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS position",
    )
    return ranked.filter(f"position <= {limit}")


def _group_by_location(point_locations: DataFrame, limit: int) -> DataFrame:
    """Collect the first ``limit`` names at each location. Later names lose every tie-break, so cannot be neighbours."""
    return (
        _first(point_locations, limit, "place", "name")
        .groupBy("place")
        .agg(*named_exprs(names="collect_list(name)"))
    )


def _with_radius(
    locations: DataFrame, dimensions: range, min_locations: int
) -> DataFrame:
    """Add a ``radius`` covering ``min_locations`` locations, and the finest grid ``level`` with cells twice that wide."""
    half_window = max(_Z_ORDER_WINDOW, min_locations)
    window_spec = f"PARTITION BY slice ORDER BY curve ROWS BETWEEN {half_window} PRECEDING AND {half_window} FOLLOWING"
    distances = f"sort_array(transform(nearby, other -> {_distance_expr(dimensions)}))"
    return (
        locations.selectExpr("*", f"{_z_order_expr(dimensions)} AS curve")
        .repartitionByRange("curve", "place")
        .selectExpr("*", "spark_partition_id() AS slice")
        .selectExpr(
            "place", "names", f"collect_list(place) OVER ({window_spec}) AS nearby"
        )
        .select(
            "place",
            "names",
            *named_exprs(
                radius=f"coalesce(try_element_at({distances}, {min_locations}), {math.sqrt(len(dimensions))}D) + 1e-12",
                level=f"int(least(greatest(floor(-log2(2 * radius)), 0), {_MAX_GRID_LEVEL}))",
            ),
        )
    )


def _join_within_radius(locations: DataFrame, dimensions: range) -> DataFrame:
    """Pair each location (``place``) with every ``neighbour`` within its search radius."""
    levels = (
        ", ".join(
            str(row.level) for row in locations.select("level").distinct().collect()
        )
        or "0"
    )
    cell_columns = [f"cell_{axis}" for axis in dimensions]
    grid_index = locations.selectExpr(
        "place AS other", "names", f"explode(array({levels})) AS level"
    ).selectExpr(
        "*",
        *(
            f"{_grid_cell_expr(f'other[{axis}]')} AS {cell_columns[axis]}"
            for axis in dimensions
        ),
    )
    probes = locations.drop("names")
    for axis in dimensions:
        min_cell = _grid_cell_expr(f"greatest(place[{axis}] - radius, 0)")
        max_cell = _grid_cell_expr(f"least(place[{axis}] + radius, 1)")
        probes = probes.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS {cell_columns[axis]}"
        )
    return (
        probes.join(grid_index, ["level", *cell_columns])
        .selectExpr(
            "place", "names", "radius", f"{_distance_expr(dimensions)} AS distance"
        )
        .filter("distance <= radius")
        .selectExpr("place", "explode(names) AS neighbour", "distance")
    )


def _grid_cell_expr(coordinate: str) -> str:
    return f"floor({coordinate} * shiftleft(1L, level))"


def _distance_expr(dimensions: range) -> str:
    deltas = [f"(place[{axis}] - other[{axis}])" for axis in dimensions]
    return "sqrt(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"


def _z_order_expr(dimensions: range) -> str:
    """Build the SQL expression for the Z-order (Morton) code, which interleaves the bits of all coordinates."""
    bits_per_axis = 62 // len(dimensions)
    interleaved_bits = " + ".join(
        f"shiftleft(bigint(getbit(floor(place[{axis}] * {2**bits_per_axis - 1}), bit)), bit * {len(dimensions)} + {axis})"
        for axis in dimensions
    )
    return f"aggregate(sequence(0, {bits_per_axis - 1}), 0L, (code, bit) -> code + {interleaved_bits})"
