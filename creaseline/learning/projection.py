"""Empirical Bayes projection of batter strike rates."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from creaseline.functions.expressions import double, named_exprs
from creaseline.learning.features import (
    FORMAT_FEATURES,
    INNINGS_PROGRESS,
    WICKETS_IN_HAND,
)
from creaseline.learning.training import (
    SCORING_START_DATE,
    get_balls_with_split,
    get_matches_with_split,
    with_features,
)
from creaseline.sources.scratch import materialize

# Features describing a batter's role and match format, without using runs scored.
_CONTEXT_FEATURES = {
    "wickets_in_hand": WICKETS_IN_HAND,
    "progress": INNINGS_PROGRESS,
    **FORMAT_FEATURES,
}


def strike_rate_projection(
    raw_df: DataFrame, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return each batter's training and holdout strike rates, and the holdout rate projected from training data.

    The projection shrinks a batter's observed rate towards that of peers with similar context features.
    Shrinkage is strong for small samples and weak for large ones.
    """
    matches = get_matches_with_split(raw_df, ["overs", "gender"], scored_from)
    balls = get_balls_with_split(raw_df, ["batter", "runs_batter"], matches)
    training_filter = "FILTER (WHERE is_training)"
    holdout_filter = "FILTER (WHERE NOT is_training)"
    batter_stats = materialize(
        balls.select("*", *named_exprs(rate="100D * runs_batter"))
        .filter("batter IS NOT NULL AND runs_batter >= 0")
        .groupBy("batter")
        .agg(
            *named_exprs(
                past_balls=f"count(*) {training_filter}",
                later_balls=f"count(*) {holdout_filter}",
                past_strike_rate=f"avg(rate) {training_filter}",
                later_strike_rate=f"avg(rate) {holdout_filter}",
                ball_variance=f"var_pop(rate) {training_filter}",
                **{
                    name: f"avg(coalesce({expr}, 0)) {training_filter}"
                    for name, expr in _CONTEXT_FEATURES.items()
                },
            )
        )
        .filter("past_balls > 0")
    )
    peer_rates_df = _with_peer_rate(batter_stats)
    observed_weight = (
        f"past_balls / (past_balls + {double(_estimate_prior_balls(peer_rates_df))})"
    )
    return peer_rates_df.filter("later_balls > 0").selectExpr(
        "batter",
        "past_balls",
        "later_balls",
        "past_strike_rate",
        "later_strike_rate",
        f"greatest(peer_rate + {observed_weight} * (past_strike_rate - peer_rate), 0) AS projected_strike_rate",
    )


def _with_peer_rate(batter_stats: DataFrame) -> DataFrame:
    """Add ``peer_rate``, the strike rate predicted from a batter's context features alone."""
    if batter_stats.isEmpty():
        return batter_stats.selectExpr("*", "0D AS peer_rate")
    features_df = with_features(batter_stats, _CONTEXT_FEATURES)
    estimator = LinearRegression(
        labelCol="past_strike_rate",
        weightCol="past_balls",
        predictionCol="peer_rate",
        regParam=1.0,
        solver="normal",
    )
    return estimator.fit(features_df).transform(features_df)


def _estimate_prior_balls(batter_stats: DataFrame) -> float:
    """Estimate the prior strength: the ball count at which the observed and peer rates get equal weight.

    This is the within-batter (ball-to-ball) variance divided by the between-batter variance in true ability.
    The latter is the residual variance around the peer rate, minus the part due to sampling noise.
    """
    within_variance, weighted_rss, batter_count, total_balls = batter_stats.selectExpr(
        "try_divide(sum(past_balls * ball_variance), sum(past_balls - 1))",
        "sum(past_balls * power(past_strike_rate - peer_rate, 2))",
        "count(*)",
        "sum(past_balls)",
    ).first()
    if not within_variance:
        return 0.0
    between_variance = (weighted_rss - batter_count * within_variance) / total_balls
    return within_variance / max(between_variance, within_variance / total_balls)
