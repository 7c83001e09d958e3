"""Analytics over ordered deliveries: milestones, hat-tricks and substitutions."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_BOWLERS_WICKET, is_winner
from creaseline.functions.expressions import quote_identifiers, named_exprs
from creaseline.models.records import INNINGS_KEY, ball_records
from creaseline.models.windows import ORDER_IN_INNINGS, ORDER_IN_MATCH, MatchWindows
from creaseline.operators.joins import bitmap_filter
from creaseline.operators.ordering import with_rank_counts
from creaseline.operators.reshape import filter_not_null, unpivot_groups
from creaseline.sources.schemas import BALL_KEY
from creaseline.sources.scratch import materialize

MILESTONES = (50, 100)

_REPLACEMENT = ("replacement_in", "replacement_out", "replacement_team")


def fastest_milestones(deliveries: DataFrame) -> DataFrame:
    """Return the ball on which each fifty and hundred was reached, ranked across all matches by balls taken."""
    balls = filter_not_null(
        ball_records(deliveries, "batter", "runs_batter"), ["batter"]
    )
    milestones = (
        MatchWindows(deliveries)
        .running(
            balls,
            [*INNINGS_KEY, "batter"],
            ORDER_IN_INNINGS,
            score="coalesce(runs_batter, 0)",
            balls_taken="1",
        )
        .filter(f"score >= {min(MILESTONES)}")
        .selectExpr("*", f"explode(array{MILESTONES}) AS milestone")
        .filter("score >= milestone")
        .groupBy(*INNINGS_KEY, "batter", "milestone")
        .agg(
            *named_exprs(
                over_number="min_by(over_number, balls_taken)",
                delivery_number="min_by(delivery_number, balls_taken)",
                balls_taken="min(balls_taken)",
            )
        )
    )
    ranked = with_rank_counts(
        materialize(milestones), ["milestone"], ["balls_taken"], highest_first=False
    )
    return ranked.selectExpr(*milestones.columns, "rows_ahead + 1 AS speed_rank")


def wicket_streaks(deliveries: DataFrame) -> DataFrame:
    """Find streaks of two or more wickets on a bowler's consecutive balls. Streaks can span overs and innings."""
    balls = filter_not_null(
        ball_records(deliveries, "bowler", "wicket_kind"), ["bowler"]
    )
    return (
        MatchWindows(deliveries)
        .running(
            balls,
            ["match_id", "bowler"],
            ORDER_IN_MATCH,
            wicketless_balls=f"int(NOT {IS_BOWLERS_WICKET})",
        )
        .filter(IS_BOWLERS_WICKET)
        .groupBy("match_id", "bowler", "wicketless_balls")
        .agg(
            *named_exprs(
                start=f"min(struct({quote_identifiers(ORDER_IN_MATCH)}))",
                wickets="count(*)",
            )
        )
        .filter("wickets >= 2")
        .selectExpr(
            "match_id", "start.*", "bowler", "wickets", "wickets >= 3 AS is_hat_trick"
        )
    )


def substitute_impact(deliveries: DataFrame) -> DataFrame:
    """Return each substitute's runs and wickets from the ball of the substitution onward, and whether their team won.

    Substitution events are merged into each player's ball timeline, and the metrics are cumulative sums
    in reverse order. This avoids joining every ball to every substitution in its match.
    """
    candidate_deliveries = bitmap_filter(
        deliveries, deliveries.filter("replacement_in IS NOT NULL").select("match_id")
    )
    balls = ball_records(
        candidate_deliveries,
        "batter",
        "bowler",
        "runs_batter",
        "wicket_kind",
        "winner",
        *_REPLACEMENT,
    )
    metrics = {
        "balls_faced": "faced",
        "runs": "scored",
        "balls_bowled": "bowled",
        "wickets": "taken",
    }
    substitution = f"struct({', '.join(_REPLACEMENT)}, {is_winner('replacement_team', 'winner')} AS team_won)"
    player_events = unpivot_groups(
        balls,
        ["player", *metrics.values(), "entry"],
        [
            ("batter", "1", "coalesce(runs_batter, 0)", "0", "0", "NULL"),
            ("bowler", "0", "0", "1", f"int({IS_BOWLERS_WICKET})", "NULL"),
            ("replacement_in", "0", "0", "0", "0", substitution),
        ],
        keep=BALL_KEY,
    )
    reverse_sort_key = (
        "array(~innings, ~over_number, ~delivery_number, int(entry IS NOT NULL))"
    )
    timeline = filter_not_null(player_events, ["player"]).select(
        "*", *named_exprs(last_first=reverse_sort_key)
    )
    return (
        MatchWindows(deliveries)
        .running(timeline, ["match_id", "player"], ["last_first"], **metrics)
        .filter("entry IS NOT NULL")
        .selectExpr(
            *BALL_KEY,
            *(f"entry.{column}" for column in _REPLACEMENT),
            *metrics,
            "entry.team_won",
        )
    )
