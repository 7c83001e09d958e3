"""Tests for streaming jobs on out-of-order micro-batches, with a restart after the first and a crash in the second."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creaseline import specs
from creaseline.models.records import match_records
from creaseline.models.star import Star
from creaseline.sources.layouts import by_match_block
from creaseline.sources.readers import (
    input_path,
    read_deliveries,
    read_input,
    read_stream,
)
from creaseline.sources.schemas import BALL_KEY, INPUT_SCHEMAS
from creaseline.sources.table import BATCH, Table
from creaseline.streaming.monitoring import FeedFreshness, PlaySessions
from creaseline.streaming.reviews import ReviewMatcher, combine_feeds
from creaseline.streaming.scores import LiveBatting, LiveScores, VenueScoring
from creaseline.streaming.warehouse import FactAppender, PlayerDimensionUpdater
from tests import awkward
from tests.builders import write_parquet
from tests.compare import assert_results_equal, run_sql
from tests.faults import crash_on_commit

NUM_BATCHES = 3


class FileStreamFeeder:
    """Write the edge-case tables to streaming source directories in batches, with rows in random order."""

    def __init__(self, spark, input_dir: Path):
        self._spark = spark
        self._folder = str(input_dir)
        self._tables = awkward.generate_tables()
        for rows in self._tables.values():
            random.Random(3).shuffle(rows)

    def deliver(self, batch_index: int) -> None:
        for table, rows in self._tables.items():
            write_parquet(
                Path(input_path(self._folder, table)) / f"{batch_index}.parquet",
                rows[batch_index::NUM_BATCHES],
                INPUT_SCHEMAS[table],
            )

    def stream(self, table: str = "ball_feed"):
        return read_stream(
            self._spark,
            input_path(self._folder, table),
            INPUT_SCHEMAS[table],
            files_per_batch=1,
        )

    def run(self, job_factory, stream_factory, crashing_table: str):
        self.deliver(0)
        job_factory().catch_up(stream_factory())
        for batch_index in range(1, NUM_BATCHES):
            self.deliver(batch_index)
        job = job_factory()
        with crash_on_commit(f"{job.target}/{crashing_table}"), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            job.catch_up(stream_factory())
        return job_factory().catch_up(stream_factory())


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamFeeder:
    return FileStreamFeeder(spark, tmp_path / "inbox")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def stated(awkward_dir):
    return lambda name: run_sql(awkward_dir, specs.statement(name))


@pytest.mark.parametrize(
    ("job", "crashing_table", "statement"),
    [
        (LiveScores, "summary", "stream_live_scores"),
        (LiveBatting, "messages", "stream_batting_scorecard"),
        (FeedFreshness, "hours", "stream_feed_freshness"),
    ],
)
def test_ball_feed_aggregates_match_reference_sql(
    spark, inbox, target, stated, job, crashing_table, statement
):
    assert_results_equal(
        inbox.run(lambda: job(spark, target), inbox.stream, crashing_table),
        stated(statement),
    )


def test_venue_scoring_does_not_reapply_adjustments_on_retry(
    spark, inbox, target, stated, awkward_dir
):
    venues_df = match_records(read_deliveries(spark, awkward_dir), "venue")
    periods_df = inbox.run(
        lambda: VenueScoring(spark, target, venues_df), inbox.stream, "messages"
    )
    assert_results_equal(periods_df, stated("stream_venue_scoring"))


def test_sessions_and_quarantined_messages_cover_entire_feed(
    spark, inbox, target, stated, awkward_dir
):
    sessions_df = inbox.run(
        lambda: PlaySessions(spark, target), inbox.stream, "sessions"
    )
    assert_results_equal(sessions_df, stated("stream_play_sessions"))
    quarantine_condition = "match_id IS NULL OR bowled_at IS NULL OR received_at > bowled_at + INTERVAL 1 HOUR"
    expected_quarantined = run_sql(
        awkward_dir, f"SELECT DISTINCT * FROM ball_feed WHERE {quarantine_condition}"
    )
    assert_results_equal(
        PlaySessions(spark, target).set_aside.read(), expected_quarantined
    )


def test_reviews_join_to_balls_regardless_of_arrival_order(
    spark, inbox, target, stated
):
    def read_feeds():
        return combine_feeds(inbox.stream("ball_feed"), inbox.stream("review_feed"))

    matched_df = inbox.run(
        lambda: ReviewMatcher(spark, target), read_feeds, "matched_reviews"
    )
    assert_results_equal(matched_df, stated("stream_review_match"))


def test_player_dimension_matches_reference_sql(spark, inbox, target, stated):
    players_df = inbox.run(
        lambda: PlayerDimensionUpdater(spark, target),
        lambda: inbox.stream("raw_deliveries"),
        "dim_players",
    )
    assert_results_equal(players_df, stated("stream_dim_players"))


def test_fact_append_preserves_batch_loaded_rows(
    spark, inbox, target, stated, awkward_dir
):
    source_df = read_deliveries(spark, awkward_dir)
    extract_df = read_input(spark, awkward_dir, "raw_deliveries_next")
    Table(spark, f"{target}/fact", by_match_block(matches=8)).replace(
        Star.of(source_df).fact
    )
    dimensions = Star.of(source_df.union(extract_df)).dimensions

    def make_job() -> FactAppender:
        return FactAppender(spark, target, Table(spark, f"{target}/fact"), dimensions)

    inbox.run(make_job, lambda: inbox.stream("raw_deliveries_next"), "fact")
    make_job().absorb(make_job().prepare(extract_df), NUM_BATCHES)
    assert_results_equal(make_job().result(), stated("stream_fact_append"))
    assert_results_equal(make_job().output.read(origin=BATCH), stated("fct_deliveries"))


def count_rows_written(job, first_batch, second_batch) -> int:
    """Count the rows in all files added by the second batch, using the job's default layouts."""
    job.absorb(job.prepare(first_batch), 0)
    initial_files = set(Path(job.target).rglob("*.parquet"))
    job.absorb(job.prepare(second_batch), 1)
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(job.target).rglob("*.parquet")) - initial_files
    )


@pytest.mark.parametrize(
    "job",
    [LiveScores, LiveBatting, FeedFreshness, PlaySessions, VenueScoring, ReviewMatcher],
)
def test_single_message_has_bounded_write_amplification(spark, target, folders, job):
    feed_df = read_input(spark, folders["sf0.01"], "ball_feed")
    correction_df = (
        feed_df.dropna(subset=[*BALL_KEY, "bowled_at"]).orderBy("message_id").limit(1)
    )
    correction_df = correction_df.withColumns(
        {
            "message_id": feed_df.message_id + 10**12,
            "runs_total": feed_df.runs_total + 1,
        }
    )
    if job is ReviewMatcher:
        reviews_df = read_input(spark, folders["sf0.01"], "review_feed")
        feed_df = combine_feeds(feed_df, reviews_df)
        correction_df = combine_feeds(correction_df, reviews_df.limit(0))
    extra_args = (
        [match_records(read_deliveries(spark, folders["sf0.01"]), "venue")]
        if job is VenueScoring
        else []
    )
    assert (
        2
        <= count_rows_written(job(spark, target, *extra_args), feed_df, correction_df)
        <= 20
    )


def test_duplicate_delivery_writes_no_player_rows(spark, target, awkward_dir):
    deliveries_df = read_deliveries(spark, awkward_dir)
    assert (
        count_rows_written(
            PlayerDimensionUpdater(spark, target), deliveries_df, deliveries_df.limit(1)
        )
        == 0
    )
