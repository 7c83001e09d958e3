"""Venue statistics and venue-adjusted batting scores."""

from pyspark.sql import DataFrame

from creaseline.functions.cricket import IS_REGULAR_INNINGS
from creaseline.functions.expressions import named_exprs, total
from creaseline.models.records import INNINGS_KEY, ball_records, match_records
from creaseline.operators.joins import choose_join_strategy
from creaseline.operators.ordering import with_rank_counts
from creaseline.operators.reshape import filter_not_null
from creaseline.sources.scratch import materialize


def individual_scores(raw_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``balls`` and ``runs`` by batter, innings and any extra source columns, excluding super overs."""
    balls = ball_records(
        raw_df.filter(IS_REGULAR_INNINGS), *group_cols, "batter", "runs_batter"
    )
    return (
        filter_not_null(balls, ["batter"])
        .groupBy(*group_cols, *INNINGS_KEY, "batter")
        .agg(*named_exprs(balls="count(*)", runs=total("runs_batter")))
    )


def venue_profile(raw_df: DataFrame) -> DataFrame:
    """Summarise first-innings totals, chasing wins and toss-winner wins per venue and format.

    The median is exact. Spark computes it from a count per distinct total, and totals have low cardinality.
    """
    matches = match_records(
        raw_df, "venue", "city", "match_type", "team_2", "toss_winner", "winner"
    )
    first_innings = ball_records(raw_df.filter("innings = 1"), "runs_total")
    totals = first_innings.groupBy("match_id").agg(
        *named_exprs(first_total=total("runs_total"))
    )
    return (
        filter_not_null(matches, ["venue"])
        .join(totals, "match_id", "left")
        .groupBy("venue", "city", "match_type")
        .agg(
            *named_exprs(
                matches="count(*)",
                decided="count(winner)",
                chasing_wins="count_if(winner = team_2)",
                toss_winner_wins="count_if(winner = toss_winner)",
                mean_first_total="avg(first_total)",
                median_first_total="median(first_total)",
                highest_first_total="max(first_total)",
            )
        )
    )


def venue_adjusted_scores(raw_df: DataFrame) -> DataFrame:
    """Return each individual score with its venue rank and percentile, and the venue's par for the balls faced."""
    scores = materialize(filter_not_null(individual_scores(raw_df, "venue"), ["venue"]))
    venue_rates = scores.groupBy("venue").agg(
        *named_exprs(runs_per_ball="sum(runs) / sum(balls)")
    )
    return choose_join_strategy(scores)(
        with_rank_counts(scores, ["venue"], ["runs"]), venue_rates, ["venue"]
    ).select(
        *scores.columns,
        *named_exprs(
            par_runs="balls * runs_per_ball",
            venue_rank="rows_ahead + 1",
            venue_percentile="(group_rows - rows_ahead) / group_rows",
        ),
    )
