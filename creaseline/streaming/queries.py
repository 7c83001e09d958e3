"""Each streaming job run to the end of a data folder's feeds, into a new target under ``spark.checkpoint.dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from creaseline.models.records import match_records
from creaseline.models.star import Star
from creaseline.session import run_concurrently
from creaseline.sources.layouts import by_match_block
from creaseline.sources.readers import read_deliveries, read_input, stream_input
from creaseline.sources.scratch import with_scratch_scope, materialize, new_scratch_path
from creaseline.sources.table import Table
from creaseline.streaming.monitoring import FeedFreshness, PlaySessions
from creaseline.streaming.reviews import ReviewMatcher, combine_feeds
from creaseline.streaming.scores import LiveBatting, LiveScores, VenueScoring
from creaseline.streaming.warehouse import FactAppender, PlayerDimensionUpdater

# A replay loads a whole season at once, so daily partitions would produce many small files.
_REPLAY_BATCH_INTERVAL = timedelta(days=30)


@with_scratch_scope
def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, stream the next extract into it, and return the appended rows."""
    initial_df = read_deliveries(spark, data_dir)
    incremental_df = read_input(spark, data_dir, "raw_deliveries_next")
    initial_star, incremental_star = run_concurrently(
        spark, lambda: Star.of(initial_df), lambda: Star.of(incremental_df)
    )
    target = new_scratch_path(spark, "fact-stream")
    fact_table = Table(spark, f"{target}/fct_deliveries", by_match_block(files=4))
    dimensions, _ = run_concurrently(
        spark,
        lambda: initial_star.dimensions.union(incremental_star.dimensions).map(
            lambda _, df: materialize(df)
        ),
        lambda: fact_table.replace(initial_star.fact),
    )
    job = FactAppender(spark, target, fact_table, dimensions)
    return job.catch_up(stream_input(spark, data_dir, "raw_deliveries_next"))


def stream_dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension, with first-seen and last-seen dates, from the deliveries stream."""
    return PlayerDimensionUpdater(spark, new_scratch_path(spark, "players")).catch_up(
        stream_input(spark, data_dir, "raw_deliveries")
    )


def stream_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard after processing the entire ball feed."""
    return LiveScores(spark, new_scratch_path(spark, "scores")).catch_up(
        stream_input(spark, data_dir, "ball_feed")
    )


def stream_batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard after processing the entire ball feed."""
    return LiveBatting(spark, new_scratch_path(spark, "batting")).catch_up(
        stream_input(spark, data_dir, "ball_feed")
    )


@with_scratch_scope
def stream_venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring per venue in 30-minute sliding windows, looking up venues in the stored deliveries."""
    venues_df = materialize(match_records(read_deliveries(spark, data_dir), "venue"))
    job = VenueScoring(
        spark,
        new_scratch_path(spark, "venue-scoring"),
        venues_df,
        partition_span=_REPLAY_BATCH_INTERVAL,
    )
    return job.catch_up(stream_input(spark, data_dir, "ball_feed"))


def stream_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and latency metrics for the ball feed."""
    job = FeedFreshness(
        spark,
        new_scratch_path(spark, "freshness"),
        partition_span=_REPLAY_BATCH_INTERVAL,
    )
    return job.catch_up(stream_input(spark, data_dir, "ball_feed"))


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play sessions for each match."""
    return PlaySessions(spark, new_scratch_path(spark, "sessions")).catch_up(
        stream_input(spark, data_dir, "ball_feed")
    )


def stream_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews joined to their ball messages, including unmatched reviews."""
    feeds_df = combine_feeds(
        stream_input(spark, data_dir, "ball_feed"),
        stream_input(spark, data_dir, "review_feed"),
    )
    return ReviewMatcher(spark, new_scratch_path(spark, "reviews")).catch_up(feeds_df)
