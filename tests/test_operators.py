"""Tests for the general-purpose operators on edge cases and adversarial inputs."""

import random
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest

from creaseline.operators import lookup
from creaseline.operators.checks import check_not_null, check_unique
from creaseline.operators.components import connected_components
from creaseline.operators.joins import (
    exclude_existing_keys,
    can_broadcast_each,
    join_selective,
    join_null_safe,
    prepare_salted_join,
    bitmap_filter,
)
from creaseline.operators.linear import pagerank, fit_ridge_effects
from creaseline.operators.memberships import (
    detect_communities,
    compute_shortest_distances,
    propagate_labels,
    propagate_until_converged,
)
from creaseline.operators.neighbours import find_nearest_neighbours
from creaseline.operators.ordering import scan_in_order
from creaseline.operators.spelling import find_pairs_within_one_edit
from creaseline.session import BROADCAST_BYTES, GROUP_ROWS
from creaseline.sources.scratch import materialize
from tests import brute_force
from tests.builders import values
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.conftest import LARGE_SCALE_CONF, session_with

MEMBERSHIP_SCHEMA = "member string, grouping int"


def test_checks_support_special_characters_in_column_names(spark):
    rows = [("x", 1), ("x", 1), ("x", None), ("y", 1), (None, 1), (None, 1)]
    df = values(spark, "`the key` string, `a.b` int", rows)
    assert collect_sorted_rows(check_unique(df, ["the key"])) == [("x", 3, 2)]
    assert collect_sorted_rows(
        check_not_null(df, ["a.b"], identify_by=["the key"])
    ) == [("a.b", "x")]


def test_broadcast_size_is_measured_in_bytes_not_rows(spark):
    session = session_with(spark, {BROADCAST_BYTES: "1000"})
    wide_df = session.range(2).selectExpr("repeat('x', 600)")
    narrow_df = session.range(30)
    assert can_broadcast_each(wide_df, narrow_df, session.range(0)) == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(("limit", "most_rows"), [("0", 10000), ("1000000", 110)])
def test_bitmap_filter_has_no_false_negatives(spark, limit, most_rows):
    session = session_with(spark, {BROADCAST_BYTES: limit})
    retained_rows = set(
        collect_sorted_rows(
            bitmap_filter(
                session.range(10000),
                session.range(0, 10000, 100).selectExpr("int(id) AS id"),
            )
        )
    )
    assert (
        retained_rows >= set(zip(range(0, 10000, 100)))
        and len(retained_rows) <= most_rows
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_selective_join_matches_null_safe_join(either_spark, how):
    left_df = either_spark.range(300).selectExpr(
        "nullif(if(id < 200, id % 150, id % 2 * 7), 0) AS key", "id"
    )
    right_df = values(
        either_spark,
        "key bigint, note string",
        [(None, "none"), (7, "one"), (7, "two"), (999, "unused")],
    )
    assert_results_equal(
        join_selective(left_df, right_df, ["key"], how),
        join_null_safe(left_df, right_df, ["key"], how),
    )


def test_lookups_match_left_joins_with_skewed_locality_key(either_spark):
    lookup_rows = [
        ("a", "1"),
        ("a", "2"),
        ("b", "3"),
        ("b", "3"),
        (None, "4"),
        *((f"k{n}", f"{n}") for n in range(5, 500)),
    ]
    rng, probe_keys = random.Random(1), [
        None,
        "unlisted",
        *(key for key, _ in lookup_rows),
    ]
    probe_keys += probe_keys[:7] * 50
    rows = [
        (rng.choice([None, None, 1]), *rng.choices(probe_keys, k=2))
        for _ in range(3 * lookup.PAGE_ROWS)
    ]
    id_lookup = lookup.Lookup(
        values(either_spark, "key string, id string", lookup_rows),
        {"x_id": "x", "y_id": "y"},
    )
    actual_df = lookup.attach_ids(
        values(either_spark, "place int, x string, y string", rows),
        [id_lookup],
        "place",
    )

    def get_expected_ids(key: str | None) -> list:
        return [
            lookup_id
            for lookup_key, lookup_id in lookup_rows
            if key is not None and lookup_key == key
        ] or [None]

    expected = [
        (*row, *pair)
        for row in rows
        for pair in product(get_expected_ids(row[1]), get_expected_ids(row[2]))
    ]
    assert sorted(collect_sorted_rows(actual_df), key=str) == sorted(expected, key=str)


def test_scan_carries_running_totals_and_lag_values_across_partitions(either_spark):
    rng = random.Random(2)
    values_by_group = {
        group: rng.choices([None, 1, 2, 5], k=size)
        for group, size in [("a", 2), ("b", 300), (None, 90)]
    }
    rows = [
        (group, position, value)
        for group, group_values in values_by_group.items()
        for position, value in enumerate(group_values)
    ]
    expected = [
        (group, position, *outputs)
        for group, group_values in values_by_group.items()
        for position, outputs in enumerate(
            zip(
                group_values,
                accumulate(value or 0 for value in group_values),
                [None, *group_values],
            )
        )
    ]
    unordered_df = values(
        either_spark, "team string, place int, value int", rng.sample(rows, len(rows))
    )
    actual_df = scan_in_order(
        unordered_df,
        ["team"],
        ["place"],
        {"so_far": "coalesce(value, 0)"},
        {"before": "value"},
    )
    assert collect_sorted_rows(actual_df) == expected


def test_one_edit_pairs_are_complete_and_unique(spark):
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abc", repeat=length)
    ]

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    actual = sorted(
        sorted(pair)
        for pair in collect_sorted_rows(
            find_pairs_within_one_edit(values(spark, "word string", zip(words)))
        )
    )
    assert actual == sorted(
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(200), 200)
    edges = [*pairwise(chain), *((299, leaf) for leaf in range(200, 299)), (300, 300)]
    expected = [
        (node, 0 if node < 200 else 200) for node in range(300) if node not in (0, 200)
    ]
    assert (
        collect_sorted_rows(connected_components(values(spark, "a int, b int", edges)))
        == expected
    )


def test_shortest_distances_have_no_depth_limit(spark):
    chain = [
        (f"m{position + offset}", position)
        for position in range(9)
        for offset in (0, 1)
    ]
    distances_df = compute_shortest_distances(
        values(spark, MEMBERSHIP_SCHEMA, [*chain, ("apart", 99)]), "m0"
    )
    assert collect_sorted_rows(distances_df) == [
        (f"m{position}", position) for position in range(10)
    ]


def test_communities_are_not_merged_by_single_shared_member(spark):
    rng = random.Random(5)
    team_sheets = [
        [f"{club}{player}" for player in rng.sample(range(8), 5)]
        for club in "abc"
        for _ in range(12)
    ]
    rows = [
        (member, sheet_id)
        for sheet_id, sheet in enumerate(team_sheets)
        for member in sheet
    ] + [("a0", 12), ("a0", 24)]
    assignments = collect_sorted_rows(
        detect_communities(values(spark, MEMBERSHIP_SCHEMA, rows)),
        "member",
        "community",
    )
    club_communities = {(member[0], community) for member, community in assignments}
    assert (
        len(club_communities)
        == len({community for _, community in club_communities})
        == 3
    )


def test_extra_iteration_does_not_change_converged_labels(spark):
    rng = random.Random(7)
    rows = {
        (f"m{sheet_id // 3 + rng.randrange(12)}", sheet_id)
        for sheet_id in range(600)
        for _ in range(4)
    }
    memberships_df = values(spark, MEMBERSHIP_SCHEMA, rows)
    labels_df = propagate_until_converged(memberships_df)
    assert propagate_labels(memberships_df, labels_df).exceptAll(labels_df).isEmpty()


def test_new_keys_are_detected_when_group_row_count_is_unchanged(either_spark):
    existing_rows = [(1, 1), (1, 2), (2, 1), (3, None), (4, 1), (4, 1), (None, 1)]
    incoming_rows = [
        (1, 1),
        (1, 3),
        (2, 1),
        (2, 5),
        (2, 5),
        (3, None),
        (4, 1),
        (None, 1),
        (None, 3),
        (5, 1),
    ]
    incoming_df, existing_df = (
        values(either_spark, "match int, ball int", rows)
        for rows in (incoming_rows, existing_rows)
    )
    assert collect_sorted_rows(
        exclude_existing_keys(incoming_df, existing_df, incoming_df.columns)
    ) == [(1, 3), (2, 5), (2, 5), (5, 1), (None, 3)]


def test_prepared_salted_join_spreads_hub_edges_across_partitions(spark):
    session = session_with(spark, LARGE_SCALE_CONF | {GROUP_ROWS: "20"})
    edges_df = session.range(900).selectExpr(
        "if(id < 600, 0, id) AS source", "id AS target"
    )
    joined_df = prepare_salted_join(edges_df, ["source"], materialize)(
        session.range(800).toDF("source")
    )
    actual = collect_sorted_rows(
        joined_df.selectExpr("target", "source", "spark_partition_id() AS task")
    )
    assert [row[:2] for row in actual] == [
        (target, target * (target >= 600)) for target in range(800)
    ]
    assert len({partition_id for _, source, partition_id in actual if source == 0}) == 3


def test_pagerank_with_hub_long_cycle_and_dangling_nodes(spark):
    cycle_edges = [(*edge, 1) for edge in pairwise([*range(400, 440), 400])]
    edges = [
        *((leaf, 0, 1) for leaf in range(1, 400)),
        (0, 400, 3),
        (0, 440, 1),
        *cycle_edges,
    ]
    weights = np.zeros((442, 442))
    for source, target, weight in edges:
        weights[source, target] = weight
    nodes_df = values(spark, "node int", zip(range(442)))
    scores_df = pagerank(
        nodes_df, values(spark, "source int, target int, weight int", edges)
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        brute_force.pagerank(weights), rel=1e-6
    )


def test_ridge_effects_when_one_pair_has_nearly_all_observations(spark):
    rng = random.Random(6)
    node_pairs = [(a, b) for a, b in product(range(8), range(8, 16)) if (a + b) % 3]
    pair_stats = [
        (a, b, rng.randrange(1, 300), rng.uniform(-90, 90)) for a, b in node_pairs
    ]
    pair_stats[0] = (0, 8, 10**8, 3e7)
    normal_matrix = 100 * np.eye(16)
    rhs = np.zeros(16)
    for a, b, count, outcome in pair_stats:
        normal_matrix[np.ix_([a, b], [a, b])] += count
        rhs[[a, b]] += outcome
    effects_df = fit_ridge_effects(
        values(spark, "a int, b int, observations bigint, observed double", pair_stats),
        penalty=100,
    )
    actual = [effect for _, effect in collect_sorted_rows(effects_df, "node", "effect")]
    assert actual == pytest.approx(np.linalg.solve(normal_matrix, rhs), abs=1e-6)


@pytest.mark.parametrize("size", [1, 4, 600])
def test_nearest_neighbours_are_exact_with_clusters_outliers_and_duplicates(
    spark, size
):
    rng = random.Random(size)
    spreads = [0, 0.001, 0.05, 0.5]
    coords_by_id = {
        f"p{n}": tuple(0.5 + spreads[n % 4] * rng.uniform(-1, 1) for _ in range(3))
        for n in range(size)
    }
    coords_by_id |= (
        {"corner": (0.0, 0.0, 0.0), "far corner": (1.0, 1.0, 1.0)} if size > 1 else {}
    )
    rows = [(point_id, *coords) for point_id, coords in coords_by_id.items()]
    points_df = values(spark, "id string, x double, y double, z double", rows)
    actual = collect_sorted_rows(
        find_nearest_neighbours(points_df, "id", ["x", "y", "z"], 5)
    )
    assert actual == sorted(brute_force.nearest_neighbours(coords_by_id, 5))
