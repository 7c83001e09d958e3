"""The models over a data folder. Each is stored in a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.learning import awards, ball_outcomes, match_state, projection, styles
from creaseline.sources.readers import read_deliveries
from creaseline.sources.scratch import new_scratch_path
from creaseline.sources.table import Table


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each ball of the holdout matches."""
    return match_state.chase_win_probability(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "chase-model")
    )


def innings_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first-innings total after each over of the holdout matches."""
    return match_state.innings_score_forecast(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "total-model")
    )


def ball_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a wicket, boundary, run or dot for each ball of the holdout matches."""
    return ball_outcomes.ball_outcome_model(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "outcome-model")
    )


def player_of_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the players in each holdout match for the player-of-the-match award."""
    return awards.player_of_match_model(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "award-model")
    )


def strike_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected and actual holdout strike rates for batters who appear in both splits."""
    return projection.strike_rate_projection(read_deliveries(spark, data_dir))


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's five nearest neighbours by batting style."""
    return styles.similar_batters(
        styles.batter_styles(read_deliveries(spark, data_dir))
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's style features and assign the batter to one of five clusters."""
    centroids_table = Table(spark, new_scratch_path(spark, "style-centres"))
    return styles.batter_style_clusters(
        styles.batter_styles(read_deliveries(spark, data_dir)), centroids_table
    )
