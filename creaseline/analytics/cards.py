"""Batting, bowling and fielding statistics under official cricket scoring rules."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import (
    IS_BOWLERS_WICKET,
    IS_LEGAL_BALL,
    IS_WICKET,
    IS_WIDE,
    is_dismissal,
)
from creaseline.functions.expressions import null_safe_sum, named_exprs, total
from creaseline.models.records import INNINGS_KEY, ball_records
from creaseline.models.windows import MatchWindows
from creaseline.operators.joins import bitmap_filter
from creaseline.operators.reshape import filter_not_null, unpivot_groups
from creaseline.sources.schemas import BALL_KEY, FIELDER_COLUMNS

DEFAULT_BALLS_PER_OVER = 6

# Pack the over and delivery numbers into one bigint that sorts correctly for any int values, including negatives.
_DELIVERY_SORT_KEY = f"shiftleft(bigint(over_number), 32) + (delivery_number + {2**31})"


def official_batting_card(deliveries: DataFrame) -> DataFrame:
    """Return each innings' batters with their positions. Wides are not balls faced, and a batter can be out at either end."""
    columns = [
        "batter",
        "non_striker",
        "runs_batter",
        "extras_wides",
        "wicket_kind",
        "wicket_player_out",
    ]
    # Pre-aggregate by striker and non-striker. Using only numeric aggregates avoids a sort-based aggregation.
    pair_totals = (
        ball_records(deliveries, *columns)
        .groupBy(
            *INNINGS_KEY, "batter", "non_striker", "wicket_kind", "wicket_player_out"
        )
        .agg(
            *named_exprs(
                first_ball=f"min({_DELIVERY_SORT_KEY})",
                last_ball=f"max({_DELIVERY_SORT_KEY})",
                scored=total("runs_batter"),
                faced=f"count_if(NOT {IS_WIDE})",
            )
        )
    )
    windows = MatchWindows(deliveries)
    player_rows = unpivot_groups(
        windows.gather(pair_totals),
        ["player", "arrival", "departure", "runs", "balls_faced"],
        [
            ("batter", "array(first_ball, 1)", "NULL", "scored", "faced"),
            ("non_striker", "array(first_ball, 2)", "NULL", "0", "0"),
            (
                f"if({IS_WICKET}, wicket_player_out, NULL)",
                "NULL",
                "struct(last_ball, wicket_kind)",
                "0",
                "0",
            ),
        ],
        keep=INNINGS_KEY,
    )
    agg_exprs = named_exprs(
        arrival="min(arrival)",
        departure="max(departure)",
        runs="sum(runs)",
        balls_faced="sum(balls_faced)",
    )
    player_totals = (
        filter_not_null(player_rows, ["player"])
        .groupBy(*INNINGS_KEY, "player")
        .agg(*agg_exprs)
    )
    return windows.running(
        filter_not_null(player_totals, ["arrival"]),
        INNINGS_KEY,
        ["arrival"],
        position="1",
    ).selectExpr(
        *INNINGS_KEY,
        "player",
        "int(position) AS batting_position",
        "runs",
        "balls_faced",
        "departure.wicket_kind AS dismissal_kind",
        f"{is_dismissal('departure.wicket_kind')} AS is_out",
    )


def official_bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Return each bowler's overs, maidens, runs, wickets and spells per innings. Runs exclude byes and penalties.

    Overs alternate between the two ends, so a spell continues as long as the bowler bowls every other over.
    """
    conceded_columns = ["runs_batter", "extras_wides", "extras_noballs"]
    balls = ball_records(
        deliveries, "bowler", "wicket_kind", "balls_per_over", *conceded_columns
    )
    windows = MatchWindows(deliveries)
    bowler_innings_key = [*INNINGS_KEY, "bowler"]
    overs = (
        windows.gather(filter_not_null(balls, ["bowler"]))
        .groupBy(*bowler_innings_key, "over_number")
        .agg(
            *named_exprs(
                legal=f"count_if({IS_LEGAL_BALL})",
                charged=f"sum({null_safe_sum(*conceded_columns)})",
                taken=f"count_if({IS_BOWLERS_WICKET})",
                stated_length="max(balls_per_over) FILTER (WHERE balls_per_over > 0)",
            )
        )
    )
    overs = windows.previous(
        overs, bowler_innings_key, ["over_number"], over_before="over_number"
    )
    over_length = f"coalesce(greatest_length, {DEFAULT_BALLS_PER_OVER})"
    return (
        windows.overall(overs, bowler_innings_key, greatest_length="max(stated_length)")
        .groupBy(*bowler_innings_key)
        .agg(
            *named_exprs(
                legal_balls="sum(legal)",
                overs=f"concat(sum(legal) div max({over_length}), '.', sum(legal) % max({over_length}))",
                maidens=f"count_if(legal >= {over_length} AND charged = 0)",
                runs_conceded="sum(charged)",
                wickets="sum(taken)",
                spells="count_if(over_before IS NULL OR over_before < over_number - 2L)",
            )
        )
    )


def fielding_records(deliveries: DataFrame) -> DataFrame:
    """Count each fielder's catches, stumpings and run-outs per season, including fielders not on a roster."""
    wicket_deliveries = bitmap_filter(
        deliveries, deliveries.filter(IS_WICKET).select(*BALL_KEY)
    )
    balls = ball_records(
        wicket_deliveries,
        "event_name",
        "season",
        "wicket_kind",
        "bowler",
        *FIELDER_COLUMNS,
    )
    first_fielder = "if(wicket_kind = 'caught and bowled', bowler, wicket_fielder_1)"
    second_fielder = (
        "if(wicket_kind = 'run out', nullif(wicket_fielder_2, wicket_fielder_1), NULL)"
    )
    fielder_dismissals = unpivot_groups(
        balls.filter(
            "wicket_kind IN ('caught', 'caught and bowled', 'stumped', 'run out')"
        ),
        ["fielder"],
        [[first_fielder], [second_fielder]],
        keep=["event_name", "season", "wicket_kind"],
    )
    return (
        filter_not_null(fielder_dismissals, ["fielder"])
        .groupBy("fielder", "event_name", "season")
        .agg(
            *named_exprs(
                catches="count_if(wicket_kind IN ('caught', 'caught and bowled'))",
                stumpings="count_if(wicket_kind = 'stumped')",
                run_outs="count_if(wicket_kind = 'run out')",
                dismissals="count(*)",
            )
        )
    )
