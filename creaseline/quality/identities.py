"""Entity resolution audits for likely duplicate player names and ids, and for names shared by different players."""

from pyspark.sql import DataFrame

from creaseline.functions.expressions import quote_identifiers, named_exprs
from creaseline.functions.text import normalize_name
from creaseline.models.dimensions import player_name_resolution
from creaseline.models.lookups import PLAYER_ROLES
from creaseline.operators.components import connected_components, with_component
from creaseline.operators.joins import choose_join_strategy, join_broadcast_or_salted
from creaseline.operators.reshape import (
    distinct_rows,
    filter_not_null,
    union_all,
    unpivot_groups,
)
from creaseline.operators.spelling import find_pairs_within_one_edit
from creaseline.sources.schemas import (
    ROSTER_COLUMNS,
    SIDES,
    roster_id_columns,
    roster_name_columns,
)
from creaseline.sources.scratch import materialize


def player_name_variants(players: DataFrame) -> DataFrame:
    """Return name pairs within edit distance 1, ignoring case, accents and punctuation.

    ``share_id`` is true if both names already have the same id in the player dimension.
    """
    normalized = (
        players.selectExpr("player_name AS name")
        .distinct()
        .selectExpr("name", f"{normalize_name('name')} AS word")
    )
    names = materialize(normalized.filter("word != ''"))
    spelling_counts = names.groupBy("word").agg(*named_exprs(spellings="count(*)"))
    exact_pairs = spelling_counts.filter("spellings > 1").selectExpr(
        "word AS word_a", "word AS word_b", "0 AS distance"
    )
    fuzzy_pairs = find_pairs_within_one_edit(spelling_counts.select("word")).selectExpr(
        "*", "1 AS distance"
    )
    name_pairs = materialize(
        exact_pairs.unionByName(fuzzy_pairs)
        .join(names.selectExpr("word AS word_a", "name AS one"), "word_a")
        .join(names.selectExpr("word AS word_b", "name AS other"), "word_b")
        .filter("distance = 1 OR one < other")
        .selectExpr(
            "least(one, other) AS name_a", "greatest(one, other) AS name_b", "distance"
        )
    )
    name_b_ids = players.selectExpr(
        "player_name AS name_b", "player_id", "true AS is_shared"
    )
    return (
        name_pairs.join(players.withColumnRenamed("player_name", "name_a"), "name_a")
        .join(name_b_ids, ["name_b", "player_id"], "left")
        .groupBy("name_a", "name_b", "distance")
        .agg(*named_exprs(share_id="count(is_shared) > 0"))
    )


def player_identity_clusters(players: DataFrame) -> DataFrame:
    """Group ids linked by shared names into connected components, each labelled with its minimum id."""
    named_players = filter_not_null(players, ["player_name"])
    join = choose_join_strategy(players)
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_ids = named_players.groupBy("player_name").agg(
        *named_exprs(anchor="min(player_id)")
    )
    edges = join(named_players, min_ids, ["player_name"]).selectExpr(
        "player_id AS a", "anchor AS b"
    )
    members = with_component(
        players, "player_id", connected_components(edges), name="cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        *named_exprs(
            cluster_ids="count(DISTINCT player_id)",
            cluster_names="count(DISTINCT player_name)",
        )
    )
    return join(
        members.select("player_id", "cluster_id").distinct(),
        cluster_sizes,
        ["cluster_id"],
    )


def namesake_audit(staged: DataFrame, players: DataFrame) -> DataFrame:
    """Compare the roster id with the fact table id for each on-field player name in each match.

    ``status`` is ``unlisted`` if the match's rosters have no id for the name, and ``ambiguous`` if they have
    several. Otherwise the fact id is ``confirmed``, or ``misattributed`` to another player with the same name.
    """
    deliveries = filter_not_null(staged, ["match_id"])
    roster_slots = [
        slot
        for side in SIDES
        for slot in zip(roster_name_columns(side), roster_id_columns(side))
    ]
    rosters = distinct_rows(deliveries, ["match_id", *ROSTER_COLUMNS])
    roster_entries = unpivot_groups(
        rosters, ["player_name", "listed_id"], roster_slots, keep=["match_id"]
    )
    on_field = deliveries.selectExpr(
        "match_id",
        f"explode(array({quote_identifiers(PLAYER_ROLES.values())})) AS player_name",
    )
    name_occurrences = union_all(
        [roster_entries, on_field.selectExpr("*", "true AS is_on_field")]
    )
    name_candidates = (
        filter_not_null(name_occurrences, ["player_name"])
        .distinct()
        .groupBy("match_id", "player_name")
        .agg(
            *named_exprs(
                candidates="count(listed_id)",
                listed_id="min(listed_id)",
                is_on_field="any(is_on_field)",
            )
        )
        .filter("is_on_field")
    )
    fact_ids = player_name_resolution(players).selectExpr(
        "player_name", "player_id AS fact_id"
    )
    status_expr = """CASE WHEN candidates = 0 THEN 'unlisted' WHEN candidates > 1 THEN 'ambiguous'
                     WHEN listed_id = fact_id THEN 'confirmed' ELSE 'misattributed' END"""
    return join_broadcast_or_salted(name_candidates, fact_ids, ["player_name"]).select(
        "match_id",
        "player_name",
        "candidates",
        *named_exprs(
            roster_id="if(candidates = 1, listed_id, NULL)",
            fact_id="fact_id",
            status=status_expr,
        ),
    )
