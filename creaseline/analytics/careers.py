"""Player statistics across matches, computed from the warehouse's scorecards and fact table.

A ``metrics`` argument accepts either a published scorecard or its underlying metrics without player names.
"""

from pyspark.sql import DataFrame

from creaseline.functions import rates
from creaseline.functions.cricket import (
    IS_BOWLERS_WICKET,
    IS_REGULAR_INNINGS,
    is_winner,
    opponent_team,
)
from creaseline.functions.dates import date_of_key
from creaseline.functions.expressions import named_exprs, total
from creaseline.operators.joins import join_null_safe
from creaseline.operators.reshape import filter_not_null, unpivot_groups
from creaseline.sources.scratch import materialize

FORM_MATCHES = 5


def career_batting(metrics: DataFrame, players: DataFrame) -> DataFrame:
    """Return each batter's career totals, highest score and rates, excluding super overs."""
    career_totals = (
        _regular_innings(metrics, "batting_team_id", "batter_name")
        .groupBy("batter_id")
        .agg(
            *named_exprs(
                innings="count(*)",
                dismissals="sum(is_out)",
                runs=total("total_runs"),
                balls="sum(balls_faced)",
                fours="sum(fours)",
                sixes="sum(sixes)",
                highest_score="max(coalesce(total_runs, 0))",
                hundreds="count_if(scored_hundred)",
                fifties="count_if(scored_fifty)",
            )
        )
    )
    return _with_canonical_name(career_totals, players, "batter").select(
        "*",
        *named_exprs(
            batting_average=rates.rounded_ratio("runs", "dismissals"),
            strike_rate=rates.batting_strike_rate("runs", "balls"),
        ),
    )


def career_bowling(metrics: DataFrame, players: DataFrame) -> DataFrame:
    """Return each bowler's career totals, best figures and rates, excluding super overs."""
    best_figures = (
        "min(struct(-wickets_taken, coalesce(runs_conceded, 0) AS runs, match_id))"
    )
    career_totals = (
        _regular_innings(metrics, "bowling_team_id", "bowler_name")
        .groupBy("bowler_id")
        .agg(
            *named_exprs(
                innings="count(*)",
                balls="sum(balls_bowled)",
                runs=total("runs_conceded"),
                wickets="sum(wickets_taken)",
                five_wicket_hauls="count_if(wickets_taken >= 5)",
                best_wickets="max(wickets_taken)",
                best_runs=f"{best_figures}.runs",
                best_match_id=f"{best_figures}.match_id",
            )
        )
    )
    return _with_canonical_name(career_totals, players, "bowler").select(
        "*",
        *named_exprs(
            overs=rates.overs_notation("balls"),
            economy_rate=rates.economy_rate("runs", "balls"),
            bowling_average=rates.bowling_average("runs", "wickets"),
            strike_rate=rates.bowling_strike_rate("balls", "wickets"),
        ),
    )


def _regular_innings(
    metrics: DataFrame, team_column: str, name_column: str
) -> DataFrame:
    """Keep innings with a non-null team, deduplicating rows that differ only in the spelling of the player's name."""
    regular_innings = filter_not_null(metrics, [team_column])
    return (
        regular_innings.drop(name_column).distinct()
        if name_column in metrics.columns
        else regular_innings
    )


def _with_canonical_name(
    career_totals: DataFrame, players: DataFrame, role: str
) -> DataFrame:
    """Add the player's name after the ID column, using the lexicographically smallest spelling."""
    id_column = f"{role}_id"
    name_column = f"{role}_name"
    names = (
        players.groupBy("player_id")
        .agg({"player_name": "min"})
        .toDF(id_column, name_column)
    )
    return career_totals.join(names, id_column, "left").selectExpr(
        id_column, name_column, *career_totals.columns[1:]
    )


def player_opponent_splits(
    batting: DataFrame, bowling: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each player's matches, wins, runs and wickets against each opponent, consistent with the mart.

    The mart can hold several rows per player and match, and only the maximum of each metric counts. The scorecards
    are therefore pre-aggregated and match versions deduplicated before joining, which avoids that join fan-out.
    """
    batting_groups = batting.groupBy(
        "match_id", *named_exprs(player_id="batter_id"), "batting_team_id"
    )
    bowling_groups = bowling.groupBy(
        "match_id", *named_exprs(player_id="bowler_id"), "bowling_team_id"
    )
    team = "coalesce(batting_team_id, bowling_team_id)"
    performances = (
        batting_groups.agg(*named_exprs(total_runs="max(total_runs)"))
        .join(
            bowling_groups.agg(*named_exprs(wickets_taken="max(wickets_taken)")),
            ["match_id", "player_id"],
            "full",
        )
        .join(
            matches.select(
                "match_id", "team1_id", "team2_id", "winner_team_id"
            ).distinct(),
            "match_id",
        )
        .select(
            "*",
            *named_exprs(opponent_team_id=opponent_team(team, "team1_id", "team2_id")),
        )
    )
    return (
        filter_not_null(performances, ["opponent_team_id"])
        .groupBy("player_id", "opponent_team_id", "match_id")
        .agg(
            *named_exprs(
                scored="coalesce(max(total_runs), 0)",
                taken="coalesce(max(wickets_taken), 0)",
                is_win=f"count_if({is_winner(team, 'winner_team_id')}) > 0",
            )
        )
        .groupBy("player_id", "opponent_team_id")
        .agg(
            *named_exprs(
                matches="count(*)",
                wins="count_if(is_win)",
                runs="sum(scored)",
                wickets="sum(taken)",
                runs_in_wins="sum(if(is_win, scored, 0))",
                all_round_matches="count_if(scored >= 30 AND taken >= 2)",
            )
        )
    )


def batting_form(metrics: DataFrame) -> DataFrame:
    """Return each batter's career totals and mean of their last five scores as of the start of each match day.

    History is aggregated by match date and joined back, so even for a skewed batter key
    the window partition has at most one row per day.
    """
    scores = materialize(
        filter_not_null(
            _regular_innings(metrics, "batting_team_id", "batter_name"),
            ["match_date_key"],
        )
        .groupBy("batter_id", "match_id")
        .agg(
            *named_exprs(
                match_date=date_of_key("min(match_date_key)"), runs=total("total_runs")
            )
        )
    )
    batter_date_key = ["batter_id", "match_date"]
    daily_totals = scores.groupBy(*batter_date_key).agg(
        *named_exprs(day_matches="count(*)", day_runs="sum(runs)")
    )
    daily_latest_scores = (
        scores.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY batter_id, match_date ORDER BY match_id DESC) AS nth",
        )
        .filter(f"nth <= {FORM_MATCHES}")
        .groupBy(*batter_date_key)
        .agg(
            *named_exprs(latest="sort_array(collect_list(struct(match_id, runs))).runs")
        )
    )
    batter_window = "PARTITION BY batter_id ORDER BY match_date"
    recent_daily_scores = f"collect_list(latest) OVER ({batter_window} ROWS BETWEEN {FORM_MATCHES} PRECEDING AND 1 PRECEDING)"
    history = daily_totals.join(daily_latest_scores, batter_date_key).select(
        *batter_date_key,
        *named_exprs(
            prior_matches=f"sum(day_matches) OVER ({batter_window}) - day_matches",
            prior_runs=f"sum(day_runs) OVER ({batter_window}) - day_runs",
            recent=f"slice(reverse(flatten({recent_daily_scores})), 1, {FORM_MATCHES})",
            days_since_last=f"datediff(match_date, lag(match_date) OVER ({batter_window}))",
        ),
    )
    return scores.join(history, batter_date_key, "left").selectExpr(
        *scores.columns,
        "prior_matches",
        "prior_runs",
        "try_divide(aggregate(recent, 0L, (so_far, score) -> so_far + score), size(recent)) AS last5_mean_runs",
        "days_since_last",
    )


def batter_bowler_matchups(fact: DataFrame) -> DataFrame:
    """Return each batter's statistics against each bowler, with their strike rate against all other bowlers."""
    matchups = materialize(
        filter_not_null(fact, ["batter_id", "bowler_id"])
        .groupBy("batter_id", "bowler_id")
        .agg(
            *named_exprs(
                matches="count(DISTINCT match_id)",
                balls="count(*)",
                runs=total("runs_batter"),
                dot_balls="count_if(runs_total = 0)",
                fours="count_if(runs_batter = 4)",
                sixes="count_if(runs_batter = 6)",
                dismissals=f"count_if(wicket_player_out_id = batter_id AND {IS_BOWLERS_WICKET})",
            )
        )
    )
    career_totals = matchups.groupBy("batter_id").agg(
        *named_exprs(all_balls="sum(balls)", all_runs="sum(runs)")
    )
    return join_null_safe(matchups, career_totals, ["batter_id"]).select(
        *matchups.columns,
        *named_exprs(
            strike_rate=rates.batting_strike_rate("runs", "balls"),
            strike_rate_elsewhere=rates.rounded_ratio(
                "100 * (all_runs - runs)", "all_balls - balls"
            ),
        ),
    )


def season_leaders(fact: DataFrame, events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top run scorers, six hitters and wicket takers per competition edition, including ties."""
    contributions = unpivot_groups(
        fact.filter(IS_REGULAR_INNINGS),
        ["category", "player_id", "amount"],
        [
            ("'runs'", "batter_id", "runs_batter"),
            ("'sixes'", "batter_id", "int(runs_batter = 6)"),
            ("'wickets'", "bowler_id", f"int({IS_BOWLERS_WICKET})"),
        ],
        keep=["event_id"],
    )
    # Spark pushes the rank limit into each task before the shuffle, so ranking a large edition stays cheap.
    leaders = (
        contributions.filter("player_id IS NOT NULL AND amount != 0")
        .groupBy("event_id", "category", "player_id")
        .agg(*named_exprs(total="sum(amount)"))
        .filter("total > 0")
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY event_id, category ORDER BY total DESC) AS position",
        )
        .filter(f"position <= {top_n}")
    )
    event_lookup = events.groupBy("event_id").agg(
        *named_exprs(event_name="max(event_name)", season="max(season)")
    )
    return leaders.join(event_lookup, "event_id", "left").select(
        *event_lookup.columns, *leaders.columns[1:]
    )
