"""Algorithms for graphs in which two ``member`` values are adjacent when they share a ``grouping``.

All operations run on the bipartite member-grouping graph, so member pairs within a grouping are never
generated. ``memberships`` is read on every iteration and should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from creaseline.functions.expressions import double, named_exprs
from creaseline.operators.components import with_component
from creaseline.operators.joins import (
    JoinFunction,
    choose_join_strategy,
    join_null_safe,
)
from creaseline.operators.reshape import union_all, unpivot_groups
from creaseline.sources.scratch import Materializer, materialize, temporary_tables


def compute_shortest_distances(memberships: DataFrame, origin: str | None) -> DataFrame:
    """Return the shortest ``distance`` in hops from ``origin`` to each reachable ``member``.

    Uses breadth-first search, expanding only the frontier. Visited groupings are dropped, which also removes
    all memberships of previously visited members.
    """
    join = choose_join_strategy(memberships)
    with temporary_tables(memberships.sparkSession) as materialize_temp:
        unvisited = memberships.select("member", "grouping")
        frontier = materialize_temp(
            unvisited.filter(col("member") == lit(origin)).select("member").distinct()
        )
        levels = [frontier]
        while not frontier.isEmpty():
            visited_groupings = join(
                unvisited, frontier, ["member"], "left_semi"
            ).selectExpr("grouping", "true AS is_entered")
            flagged = materialize_temp(
                join(unvisited, visited_groupings.distinct(), ["grouping"])
            )
            frontier = materialize_temp(
                flagged.filter("is_entered")
                .select("member")
                .distinct()
                .subtract(frontier)
            )
            unvisited = flagged.filter("is_entered IS NULL").drop("is_entered")
            levels.append(frontier)
        return materialize(
            union_all(
                level.withColumn("distance", lit(hops))
                for hops, level in enumerate(levels)
            )
        )


def detect_communities(memberships: DataFrame) -> DataFrame:
    """Label each membership with its member's ``community`` and its ``grouping_community``.

    Label propagation finds dense initial communities, which are then merged while modularity increases.
    Both phases run to convergence. The result does not depend on row order or partitioning.
    """
    join = choose_join_strategy(memberships)
    with temporary_tables(memberships.sparkSession) as materialize_temp:
        labelled = materialize_temp(
            _with_labels(
                memberships,
                propagate_until_converged(memberships, materialize_temp),
                join,
            )
        )
        merged = _merge_by_modularity(labelled, materialize_temp)
        for column in ("community", "grouping_community"):
            labelled = with_component(labelled, column, merged, name=column, join=join)
        return materialize(labelled)


def propagate_until_converged(
    memberships: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Run :func:`propagate_labels` until no label changes, and return each member's ``label``.

    Convergence is guaranteed: each iteration either increases the number of memberships whose member and grouping
    labels agree, or only moves labels towards the one that wins ties.
    """
    join = choose_join_strategy(memberships)
    labels = keep(
        memberships.groupBy("member").agg(
            *named_exprs(label="struct(-count(*) AS idleness, member)")
        )
    )
    while True:
        previous_labels = labels
        labels = keep(propagate_labels(memberships, labels, join))
        if labels.join(previous_labels, ["member", "label"], "left_anti").isEmpty():
            return labels


def propagate_labels(
    memberships: DataFrame, labels: DataFrame, join: JoinFunction = join_null_safe
) -> DataFrame:
    """Assign each grouping its members' most frequent label, then each member its groupings' most frequent label.

    Ties go to the label of the member with the most memberships.
    """
    return _assign_majority_label(
        memberships,
        _assign_majority_label(memberships, labels, "member", "grouping", join),
        "grouping",
        "member",
        join,
    )


def _assign_majority_label(
    memberships: DataFrame,
    labels: DataFrame,
    source: str,
    target: str,
    join: JoinFunction,
) -> DataFrame:
    return (
        join(memberships, labels, [source], "inner")
        .groupBy(target, "label")
        .agg(*named_exprs(votes="count(*)"))
        .groupBy(target)
        .agg(*named_exprs(label="min(struct(-votes, label)).label"))
    )


def _with_labels(
    memberships: DataFrame, labels: DataFrame, join: JoinFunction
) -> DataFrame:
    grouping_labels = _assign_majority_label(
        memberships, labels, "member", "grouping", join
    )
    member_communities = labels.selectExpr("member", "label.member AS community")
    grouping_communities = grouping_labels.selectExpr(
        "grouping", "label.member AS grouping_community"
    )
    return join(
        join(memberships, member_communities, ["member"]),
        grouping_communities,
        ["grouping"],
    )


def _merge_by_modularity(labelled: DataFrame, keep: Materializer) -> DataFrame:
    """Map each initial community (``node``) to its merged ``component``, using only community-level edges."""
    endpoint_pairs = [
        ("community", "grouping_community"),
        ("grouping_community", "community"),
    ]
    edge_counts = (
        unpivot_groups(labelled, ["a", "b"], endpoint_pairs)
        .groupBy("a", "b")
        .agg(*named_exprs(node="a", shared="count(*)"))
    )
    edges = keep(edge_counts)
    total_volume = edges.selectExpr("sum(shared)").first()[0] or 1
    while not (merges := keep(_find_best_merges(edges, total_volume))).isEmpty():
        edges = keep(
            with_component(
                with_component(edges, "a", merges, name="a"), "b", merges, name="b"
            )
        )
    return edges.selectExpr("node", "a AS component").distinct()


def _find_best_merges(edges: DataFrame, total_volume: int) -> DataFrame:
    """Return each community (``node``) to merge, with the neighbour (``component``) giving the highest modularity gain.

    A community merges only into a larger neighbour that is not itself merging, which prevents cycles and chains.
    """
    edge_weights = edges.groupBy("a", "b").agg(*named_exprs(shared="sum(shared)"))
    volumes = edges.groupBy("a").agg(*named_exprs(volume="sum(shared)"))
    for endpoint in ("a", "b"):
        edge_weights = join_null_safe(
            edge_weights, volumes.toDF(endpoint, f"{endpoint}_volume"), [endpoint]
        )
    gain = f"shared - a_volume / {double(total_volume)} * b_volume"
    candidate_merges = (
        edge_weights.filter(f"a != b AND {gain} > 0")
        .groupBy("a", "a_volume")
        .agg(*named_exprs(best=f"max(struct({gain}, b_volume, b))"))
        .filter("best.b_volume > a_volume OR best.b_volume = a_volume AND best.b > a")
        .selectExpr("a AS node", "best.b AS component")
    )
    return candidate_merges.join(
        candidate_merges.selectExpr("node AS component"), "component", "left_anti"
    )
