"""Tests for the linear solver with vectors below and above the broadcast threshold."""

from itertools import product

import numpy as np
import pytest

from creaseline.operators.linear import solve_fixed_point
from creaseline.session import BROADCAST_BYTES
from tests.builders import values
from tests.compare import collect_sorted_rows
from tests.conftest import session_with
from tests.volumes import get_shuffled_columns, capture_intermediate_results


@pytest.mark.parametrize(("limit", "moves_edges"), [("0", True), ("1000", False)])
def test_iterations_shuffle_edges_only_when_vector_cannot_be_broadcast(
    spark, monkeypatch, limit, moves_edges
):
    session = session_with(
        spark, {BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    edges = [
        (source, target, (source + target) % 3 / 40)
        for source, target in product(range(10), range(1, 11))
    ]
    weights = np.zeros((12, 12))
    for source, target, weight in edges:
        weights[target, source] = weight
    intermediate_dfs = capture_intermediate_results(session, monkeypatch)
    constants_df = session.range(12).selectExpr(
        "int(id) AS node", "double(id + 1) AS value"
    )
    solution_df = solve_fixed_point(
        values(session, "source int, target int, weight double", edges),
        constants_df,
        1e-7,
    )
    expected = np.linalg.solve(np.eye(12) - weights, np.arange(1, 13))
    assert [value for _, value in collect_sorted_rows(solution_df)] == pytest.approx(
        expected, abs=1e-6
    )
    assert {
        "weight" in get_shuffled_columns(df)
        for df in intermediate_dfs
        if "power_1" in df.columns
    } == {moves_edges}
