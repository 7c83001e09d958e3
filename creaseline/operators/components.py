"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from creaseline.functions.expressions import named_exprs
from creaseline.operators.joins import (
    JoinFunction,
    choose_join_strategy,
    join_null_safe,
)
from creaseline.operators.reshape import unpivot_groups
from creaseline.sources.scratch import materialize, temporary_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to the minimum node of its ``component``.

    The minimum node of each component has no row of its own.
    """
    with temporary_tables(input_edges.sparkSession) as materialize_temp:
        edges = materialize_temp(
            input_edges.filter("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )
        join = choose_join_strategy(edges)
        while not _is_star_forest(edges):
            edges = materialize_temp(
                _small_star(_large_star(edges, join), join).distinct()
            )
        return materialize(edges.selectExpr("high AS node", "low AS component"))


def with_component(
    df: DataFrame,
    node_column: str,
    components: DataFrame,
    name: str,
    join: JoinFunction = join_null_safe,
) -> DataFrame:
    """Set the column ``name`` to the component of ``node_column``, defaulting to the node itself."""
    joined = join(
        df,
        components.select("node", "component").toDF(node_column, "_component"),
        [node_column],
    )
    return joined.withColumn(name, coalesce("_component", node_column)).drop(
        "_component"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return unpivot_groups(
        edges, ["node", "neighbour"], [("high", "low"), ("low", "high")]
    )


def _large_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_exprs(lowest="min(low)"))
        .withColumnRenamed("high", "low")
    )
    return join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(*named_exprs(lowest="min(low)"))
    return join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named_exprs(links="count(*)", downward="count_if(neighbour < node)"))
    )
    return degrees.filter("downward > 0 AND links > 1").isEmpty()
