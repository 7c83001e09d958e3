"""Batting and bowling metrics per player and match.

These metrics count deliveries as recorded, which differs from official scoring: wides count as
balls, and the bowler is charged every run. See ``analytics.cards`` for metrics that follow the scoring rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creaseline.functions import rates
from creaseline.functions.cricket import IS_BOWLERS_WICKET, batting_milestones
from creaseline.functions.expressions import named_exprs
from creaseline.operators.joins import hint_each_by_size
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.scratch import materialize

_BATTER_KEY = ("batting_team_id", "batter_id")
_BOWLER_KEY = ("bowling_team_id", "bowler_id")
BATTING_GRAIN = ("match_id", "match_date_key", *_BATTER_KEY)
BOWLING_GRAIN = ("match_id", "match_date_key", *_BOWLER_KEY)

BATTING_TOTALS = {
    "total_runs": "sum(runs_batter)",
    "balls_faced": "count(*)",
    "fours": "count_if(runs_batter = 4)",
    "sixes": "count_if(runs_batter = 6)",
    "dismissals": "count_if(is_wicket AND wicket_player_out_id = batter_id)",
}
BOWLING_TOTALS = {
    "balls_bowled": "count(*)",
    "runs_conceded": "sum(runs_total)",
    "wickets_taken": f"count_if({IS_BOWLERS_WICKET})",
    "dot_balls": "count_if(runs_total = 0)",
    "fours_conceded": "count_if(runs_total = 4)",
    "sixes_conceded": "count_if(runs_total = 6)",
    "wides": "sum(extras_wides)",
    "noballs": "sum(extras_noballs)",
}

# Each scorecard's output columns, in order, as expressions over its totals.
BATTING_METRICS = {
    **{total: total for total in BATTING_TOTALS if total != "dismissals"},
    "is_out": "int(dismissals > 0)",
    "strike_rate": rates.batting_strike_rate("total_runs", "balls_faced"),
    **batting_milestones("total_runs"),
}
BOWLING_METRICS = {
    "balls_bowled": "balls_bowled",
    "overs_bowled_decimal": rates.overs_notation("balls_bowled"),
    **{total: total for total in BOWLING_TOTALS},
    "economy_rate": rates.economy_rate("runs_conceded", "balls_bowled"),
    "bowling_average": rates.bowling_average("runs_conceded", "wickets_taken"),
    "bowling_strike_rate": rates.bowling_strike_rate("balls_bowled", "wickets_taken"),
}


def select_scorecard_lookups(
    matches: DataFrame, players: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the dimension columns a scorecard needs. If these are broadcast, its totals are shuffled only once."""
    return matches.select("match_id", "match_date_key"), players.select(
        "player_id", "player_name"
    )


def compute_batting_metrics(fact: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute metrics per batter and match. A super over gets a separate row with a null team.

    ``is_out`` is set only for a dismissal on a ball that the batter faced.
    """
    return _derive_batting_metrics(
        fact.groupBy("match_id", *_BATTER_KEY).agg(*named_exprs(**BATTING_TOTALS)),
        matches,
    )


def compute_bowling_metrics(fact: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute metrics per bowler and match. ``wides`` and ``noballs`` are run totals, null if none were recorded."""
    return _derive_bowling_metrics(
        fact.groupBy("match_id", *_BOWLER_KEY).agg(*named_exprs(**BOWLING_TOTALS)),
        matches,
    )


def batting_scorecard(
    fact: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Join batter names to the output of :func:`compute_batting_metrics`, with one row per name variant."""
    return _with_player_name(compute_batting_metrics(fact, matches), players, "batter")


def bowling_scorecard(
    fact: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Join bowler names to the output of :func:`compute_bowling_metrics`, with one row per name variant."""
    return _with_player_name(compute_bowling_metrics(fact, matches), players, "bowler")


def build_scorecards(
    fact: DataFrame, matches: DataFrame, players: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the batting and bowling scorecards in one pass, to avoid recomputing an unmaterialized fact table."""
    grouping_sets = [["match_id", *_BATTER_KEY], ["match_id", *_BOWLER_KEY]]
    grouped = fact.groupingSets(grouping_sets, "match_id", *_BATTER_KEY, *_BOWLER_KEY)
    totals = materialize(grouped.agg(*named_exprs(**BATTING_TOTALS, **BOWLING_TOTALS)))
    match_dates, player_names = hint_each_by_size(
        *select_scorecard_lookups(matches, players)
    )
    batting = _derive_batting_metrics(totals, match_dates)
    bowling = _derive_bowling_metrics(totals, match_dates)
    return _with_player_name(batting, player_names, "batter"), _with_player_name(
        bowling, player_names, "bowler"
    )


def join_match_context(
    totals: DataFrame,
    matches: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``match_date_key`` from the match dimension to totals aggregated by match and ``group_by``.

    A ball counts once per matching dimension row: unknown matches are dropped, and a match with two
    versions counts twice. Pre-aggregating and multiplying by the version count avoids a ball-level join.
    """
    version_counts = matches.groupBy("match_id", "match_date_key").agg(
        *named_exprs(versions="count(*)")
    )
    return totals.join(version_counts, "match_id").selectExpr(
        "match_id",
        "match_date_key",
        *group_by,
        *(f"{measure} * versions AS {measure}" for measure in measures),
    )


def _derive_batting_metrics(totals: DataFrame, matches: DataFrame) -> DataFrame:
    joined = join_match_context(
        filter_not_null(totals, ["batter_id"]),
        matches,
        _BATTER_KEY,
        list(BATTING_TOTALS),
    )
    return joined.select(*BATTING_GRAIN, *named_exprs(**BATTING_METRICS))


def _derive_bowling_metrics(totals: DataFrame, matches: DataFrame) -> DataFrame:
    joined = join_match_context(
        filter_not_null(totals, ["bowler_id"]),
        matches,
        _BOWLER_KEY,
        list(BOWLING_TOTALS),
    )
    return joined.select(*BOWLING_GRAIN, *named_exprs(**BOWLING_METRICS))


def _with_player_name(metrics: DataFrame, players: DataFrame, role: str) -> DataFrame:
    player_names = players.selectExpr(
        f"player_id AS {role}_id", f"player_name AS {role}_name"
    )
    columns = list(metrics.columns)
    columns.insert(columns.index(f"{role}_id") + 1, f"{role}_name")
    return metrics.join(player_names, f"{role}_id", "left").selectExpr(*columns)
