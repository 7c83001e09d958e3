"""Graph analytics on batter-bowler matchups and teammate relationships."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_BOUNDARY, IS_BOWLERS_WICKET
from creaseline.functions.expressions import double, named_exprs, total
from creaseline.models.records import ball_records
from creaseline.operators.joins import choose_join_strategy
from creaseline.operators.linear import pagerank, fit_ridge_effects
from creaseline.operators.memberships import (
    detect_communities,
    compute_shortest_distances,
)
from creaseline.operators.reshape import filter_not_null, unpivot_groups
from creaseline.sources.scratch import materialize


def opposition_adjusted_rates(raw: DataFrame, prior_balls: float = 100) -> DataFrame:
    """Compute raw and opposition-adjusted runs per ball for each batter and bowler.

    A ball's runs are modelled as the global mean plus a batter effect and a bowler effect. Ridge
    regularization shrinks the effects as if each player had ``prior_balls`` extra balls at the mean.
    """
    columns = ["batter", "bowler", "runs_batter"]
    matchups = materialize(
        filter_not_null(ball_records(raw, *columns), columns)
        .groupBy("batter", "bowler")
        .agg(*named_exprs(balls="count(*)", runs="sum(runs_batter)"))
    )
    global_mean = double(matchups.selectExpr("sum(runs) / sum(balls)").first()[0] or 0)
    pairs = matchups.select(
        *named_exprs(a="'batter:' || batter", b="'bowler:' || bowler"),
        *named_exprs(observations="balls", observed=f"runs - balls * {global_mean}"),
    )
    return fit_ridge_effects(pairs, prior_balls).select(
        *named_exprs(
            role="split(node, ':', 2)[0]",
            player="split(node, ':', 2)[1]",
            balls="observations",
            raw_rate=f"bigint(rint(observed + observations * {global_mean})) / observations",
            adjusted_rate=f"{global_mean} + effect",
        )
    )


def player_duel_rank(fact: DataFrame) -> DataFrame:
    """Compute player PageRank, weighting bowler-to-batter edges by boundaries and batter-to-bowler edges by wickets."""
    matchups = (
        fact.filter("batter_id != bowler_id")
        .groupBy("batter_id", "bowler_id")
        .agg(
            *named_exprs(
                boundaries=f"count_if({IS_BOUNDARY})",
                wickets=f"count_if({IS_BOWLERS_WICKET})",
            )
        )
    )
    edge_columns = [
        ("bowler_id", "batter_id", "boundaries"),
        ("batter_id", "bowler_id", "wickets"),
    ]
    edges = materialize(
        unpivot_groups(matchups, ["source", "target", "weight"], edge_columns)
    )
    players = edges.groupBy(*named_exprs(node="target")).agg(
        *named_exprs(duels_won=total("weight"))
    )
    return players.join(
        pagerank(players, edges.filter("weight > 0")), "node"
    ).withColumnRenamed("node", "player_id")


def teammate_distance(team_sheets: DataFrame) -> DataFrame:
    """Return each player's match count and shortest-path distance from the most-capped player.

    Distance is measured in teammate hops and is null for unreachable players.
    """
    memberships = _build_memberships(team_sheets)
    match_counts = memberships.groupBy("member").agg(
        *named_exprs(matches="count(DISTINCT match_id)")
    )
    source_id = match_counts.selectExpr("min(struct(-matches, member)).member").first()[
        0
    ]
    return match_counts.join(
        compute_shortest_distances(memberships, source_id), "member", "left"
    ).withColumnRenamed("member", "player_id")


def player_communities(team_sheets: DataFrame) -> DataFrame:
    """Assign each player to a community of frequent teammates, labelled with its most-capped player's ID.

    ``community_players`` is the community size. ``loyalty`` is the fraction of the player's ``team_sheets``
    that belong to their own community, so a low value indicates a player who moves between communities.
    """
    players = materialize(
        detect_communities(_build_memberships(team_sheets))
        .groupBy("member", "community")
        .agg(
            *named_exprs(
                team_sheets="count(*)",
                loyalty="count_if(community = grouping_community) / count(*)",
            )
        )
    )
    communities = players.groupBy("community").agg(
        *named_exprs(
            community_id="min(struct(-team_sheets, member)).member",
            community_players="count(*)",
        )
    )
    return choose_join_strategy(players)(
        players, communities, ["community"]
    ).selectExpr(
        "member AS player_id",
        "community_id",
        "community_players",
        "team_sheets",
        "loyalty",
    )


def _build_memberships(team_sheets: DataFrame) -> DataFrame:
    return materialize(
        team_sheets.selectExpr(
            "match_id", "player_id AS member", "concat(match_id, '/', side) AS grouping"
        )
    )
