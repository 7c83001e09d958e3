"""Entry points that run the rating and graph algorithms on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.models.bridges import team_sheets
from creaseline.models.star import read_star
from creaseline.networks import elo, expected_runs, players
from creaseline.sources.readers import read_deliveries


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each team."""
    return elo.team_elo_ratings(read_deliveries(spark, data_dir))


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining runs for each first-innings state."""
    return expected_runs.expected_runs_table(read_deliveries(spark, data_dir))


def opposition_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs per ball for each batter and bowler, adjusted for opponent strength."""
    return players.opposition_adjusted_rates(read_deliveries(spark, data_dir))


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank in the batter-bowler matchup graph."""
    return players.player_duel_rank(read_star(spark, data_dir).fact)


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the most-capped player."""
    return players.teammate_distance(team_sheets(read_deliveries(spark, data_dir)))


def player_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each player to a community of frequent teammates."""
    return players.player_communities(team_sheets(read_deliveries(spark, data_dir)))
