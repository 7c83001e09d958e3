"""A join-based solver for large sparse linear systems, used for PageRank and ridge regression.

The matrix and vectors stay distributed throughout. Only a few inner products are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creaseline.functions.expressions import double, named_exprs, total
from creaseline.operators.joins import (
    can_broadcast_each,
    choose_join_strategy,
    prepare_salted_join,
)
from creaseline.operators.reshape import filter_not_null, union_all, unpivot_groups
from creaseline.sources.scratch import Materializer, materialize, temporary_tables

_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 200
_STATE_COLUMNS = ["solution", "correction", "effect"]


def solve_fixed_point(
    matrix: DataFrame, constants: DataFrame, tolerance: float
) -> DataFrame:
    """Solve x = c + Mx, returning x as a ``value`` per ``node``. The spectral radius of M must be below 1.

    ``constants`` gives each node's c as ``value``; ``matrix`` holds (``source``, ``target``,
    ``weight``). The Euclidean norm of the final residual is at most ``tolerance``.

    Uses restarted GMRES augmented with the previous correction (Baker, Jessup and Manteuffel,
    2005). Each cycle applies M several times in one Spark query, then takes the linear combination of
    those products that minimises the residual. This needs about half the joins of fixed-point iteration.
    """
    with temporary_tables(matrix.sparkSession) as materialize_temp:
        constants = materialize_temp(constants)
        with_powers = _prepare_matrix_powers(matrix, constants, materialize_temp)
        state = constants.select(
            "node",
            *named_exprs(residual="value", solution="0D", correction="0D", effect="0D"),
        )
        steps = _STEPS_PER_CYCLE
        for _ in range(_MAX_CYCLES):
            state, norm_before, norm_after = _apply_correction(
                materialize_temp(with_powers(state, steps)), steps
            )
            if norm_after <= tolerance:
                return materialize(state.selectExpr("node", "solution AS value"))
            steps = _estimate_remaining_steps(steps, norm_before, norm_after, tolerance)
    raise ArithmeticError(
        f"The residual is still {norm_after:g} after {_MAX_CYCLES} cycles"
    )


def _prepare_matrix_powers(
    matrix: DataFrame, vector: DataFrame, keep: Materializer
) -> Callable[[DataFrame, int], DataFrame]:
    """Materialize the matrix in a layout suited to the vector's size, and return a function that adds powers to a state."""
    if all(can_broadcast_each(vector)):
        edges = keep(matrix.hint("rebalance", "target").sortWithinPartitions("target"))
        return partial(_with_broadcast_powers, edges)
    return partial(
        _with_powers,
        prepare_salted_join(
            keep(_with_self_loops(matrix, vector)), ["source", "for_newest"], keep
        ),
    )


def _with_broadcast_powers(edges: DataFrame, state: DataFrame, steps: int) -> DataFrame:
    """Compute the same result as :func:`_with_powers` by broadcasting the vector to ``edges`` clustered by target.

    The edges are aggregated map-side, so each step shuffles only about one row per node.
    """
    # Filter explicitly: Spark would infer this from the joins for only some uses of a power, and so compute it twice.
    edges = filter_not_null(edges, ["source", "target"])
    power = state.selectExpr("node", "residual AS value")
    power_dfs = [state.selectExpr("node", "residual AS power_0", *_STATE_COLUMNS)]
    for step in range(1, steps + 1):
        contributions = edges.join(broadcast(power.toDF("source", "value")), "source")
        power = contributions.groupBy(*named_exprs(node="target")).agg(
            *named_exprs(value="sum(value * weight)")
        )
        power_dfs.append(power.toDF("node", f"power_{step}"))
    stacked = union_all(power_dfs)
    return stacked.groupBy("node").agg(
        *named_exprs(**{column: total(column) for column in stacked.columns[1:]})
    )


def _with_self_loops(matrix: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges that propagate each node's latest value, plus null-weight self-loops that preserve all its values."""
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "explode(array(true, false)) AS for_newest"
    )
    return union_all([matrix.selectExpr("*", "true AS for_newest"), self_loops])


def _with_powers(
    with_edges: Callable[[DataFrame], DataFrame], state: DataFrame, steps: int
) -> DataFrame:
    """Return the state with Krylov vectors ``power_0`` to ``power_<steps>``, where ``power_k`` is M^k times the residual.

    Intermediate values are in long format, indexed by ``age``. Each step produces a new value with age 0
    and increments the other ages, so every step is the same join and sum over narrow rows.
    """
    long_state = state.selectExpr(
        "node",
        f"posexplode(array(residual, {', '.join(_STATE_COLUMNS)})) AS (age, value)",
    )
    group_keys = named_exprs(node="target", age="if(weight IS NULL, age + 1, 0)")
    for _ in range(steps):
        contributions = with_edges(
            long_state.selectExpr(
                "node AS source", "age = 0 AS for_newest", "age", "value"
            )
        )
        long_state = contributions.groupBy(group_keys).agg(
            *named_exprs(value="sum(value * nvl(weight, 1))")
        )
    columns_by_age = [
        *(f"power_{step}" for step in range(steps, -1, -1)),
        *_STATE_COLUMNS,
    ]
    return long_state.groupBy("node").agg(
        *named_exprs(
            **{
                column: f"sum(if(age = {age}, value, 0))"
                for age, column in enumerate(columns_by_age)
            }
        )
    )


def _apply_correction(powers: DataFrame, steps: int) -> tuple[DataFrame, float, float]:
    """Apply the least-squares correction. Return the new state and the residual norms before and after."""
    directions = [*(f"power_{step}" for step in range(steps)), "correction"]
    effects = [
        *(f"(power_{step} - power_{step + 1})" for step in range(steps)),
        "effect",
    ]
    gram = _compute_gram_matrix(powers, [*effects, "power_0"])
    coefficients = _solve_least_squares(gram)
    norm_before = math.sqrt(gram[-1, -1])
    if _estimate_residual_norm(gram, coefficients) > 0.999 * norm_before:
        # Restarted GMRES can stagnate on a highly asymmetric matrix; fixed-point iteration always makes progress.
        coefficients = np.append(np.ones(steps), 0)
    correction = _linear_combination_expr(coefficients, directions)
    effect = _linear_combination_expr(coefficients, effects)
    state = powers.select(
        "node",
        *named_exprs(
            residual=f"power_0 - {effect}", solution=f"solution + {correction}"
        ),
        *named_exprs(correction=correction, effect=effect),
    )
    return state, norm_before, _estimate_residual_norm(gram, coefficients)


def _solve_least_squares(gram: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, return the coefficients that best approximate the last vector from the others."""
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    cosines = gram[:-1, :-1] / np.outer(norms, norms)
    return np.linalg.lstsq(cosines, gram[:-1, -1] / norms, rcond=1e-12)[0] / norms


def _compute_gram_matrix(df: DataFrame, vectors: Sequence[str]) -> np.ndarray:
    upper_indices = np.triu_indices(len(vectors))
    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper_indices] = df.selectExpr(
        *(total(f"{vectors[i]} * {vectors[j]}") for i, j in zip(*upper_indices))
    ).first()
    return gram + np.triu(gram, 1).T


def _estimate_residual_norm(gram: np.ndarray, coefficients: np.ndarray) -> float:
    """Estimate the residual norm after a correction, with a margin for floating-point cancellation."""
    weights = np.append(-coefficients, 1)
    return math.sqrt(
        max(weights @ gram @ weights, 0)
        + 1e-15 * (abs(weights) @ abs(gram) @ abs(weights))
    )


def _linear_combination_expr(coefficients: np.ndarray, vectors: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(
            f"{double(coefficient)} * {vector}"
            for coefficient, vector in zip(coefficients, vectors)
        )
        + ")"
    )


def _estimate_remaining_steps(
    steps: int, norm_before: float, norm_after: float, tolerance: float
) -> int:
    """Estimate the steps needed to reach ``tolerance`` at the last cycle's convergence rate, capped at a full cycle."""
    if norm_after >= norm_before:
        return _STEPS_PER_CYCLE
    return min(
        _STEPS_PER_CYCLE,
        1
        + math.ceil(
            steps
            * math.log(tolerance / norm_after)
            / math.log(norm_after / norm_before)
        ),
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute a weighted PageRank ``score`` per ``node``, with mean 1, from (``source``, ``target``, ``weight``) edges.

    Dangling nodes distribute their score uniformly, just like the teleport term. This only rescales
    the scores, so it is omitted from the linear system and accounted for by the final normalisation.
    """
    out_weights = edges.groupBy("source").agg(*named_exprs(outgoing="sum(weight)"))
    transition_matrix = choose_join_strategy(edges)(
        edges, out_weights, ["source"]
    ).select(
        "source",
        "target",
        *named_exprs(weight=f"{double(damping)} * weight / outgoing"),
    )
    raw_scores = solve_fixed_point(
        transition_matrix,
        nodes.select("node", *named_exprs(value=double(1 - damping))),
        tolerance,
    )
    mean = raw_scores.selectExpr("coalesce(avg(value), 1D)").first()[0]
    return raw_scores.selectExpr("node", f"value / {double(mean)} AS score")


def fit_ridge_effects(
    pairs: DataFrame, penalty: float, tolerance: float = 1e-6
) -> DataFrame:
    """Fit an additive ``effect`` per ``node`` to pairwise observations using ridge regression.

    ``pairs`` holds nodes ``a`` and ``b``, their number of ``observations`` and the ``observed`` sum.
    The effects minimise the squared error plus an L2 term weighted by ``penalty``, and the effect vector
    is within ``tolerance`` of the optimum. The result also has ``observations`` and ``observed`` totals per node.
    """
    edges = unpivot_groups(
        pairs,
        ["source", "target"],
        [("a", "b"), ("b", "a")],
        keep=["observations", "observed"],
    )
    totals = named_exprs(observations="sum(observations)", observed="sum(observed)")
    # Numeric node ids keep the rows narrow at each step. They are nondeterministic, so materialize them before use.
    node_attributes = named_exprs(
        scale=f"sqrt(observations + {penalty})", number="monotonically_increasing_id()"
    )
    nodes = materialize(
        edges.groupBy(*named_exprs(node="source"))
        .agg(*totals)
        .select("*", *node_attributes)
    )
    join = choose_join_strategy(edges)
    for endpoint in ("source", "target"):
        edges = join(
            edges,
            nodes.selectExpr(
                f"node AS {endpoint}", f"struct(number, scale) AS {endpoint}_node"
            ),
            [endpoint],
        )
    # Scaling both endpoints by the square root of the diagonal keeps the normal equations symmetric.
    matrix = edges.select(
        *named_exprs(source="source_node.number", target="target_node.number"),
        *named_exprs(weight="-observations / (source_node.scale * target_node.scale)"),
    )
    max_scale = nodes.selectExpr("coalesce(max(scale), 1D)").first()[0]
    constants = nodes.selectExpr("number AS node", "observed / scale AS value")
    scaled_effects = solve_fixed_point(
        matrix, constants, tolerance * penalty / max_scale
    ).toDF("number", "value")
    return nodes.join(scaled_effects, "number").selectExpr(
        "node", "observations", "observed", "value / scale AS effect"
    )
