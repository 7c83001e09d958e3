"""Stream-stream join of umpire reviews to ball messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.dates import to_microseconds, time_bucket_index
from creaseline.operators.reshape import distinct_rows, filter_not_null, union_all
from creaseline.sources.layouts import MATCH_BLOCK_LAYOUT, PartitionLayout
from creaseline.sources.schemas import BALL_KEY
from creaseline.streaming.job import GroupSummary

DECISION_WINDOW = timedelta(seconds=300)

_MESSAGE_COLUMNS = ("message_id", *BALL_KEY, "bowled_at", "bowler", "wicket_kind")
_REVIEW_COLUMNS = ("review_id", *BALL_KEY, "decided_at", "review_by", "review_decision")


def combine_feeds(ball_feed_df: DataFrame, review_feed_df: DataFrame) -> DataFrame:
    """Union the ball and review feeds into one stream so that a single checkpoint tracks both."""
    return union_all(
        [
            ball_feed_df.selectExpr(*_MESSAGE_COLUMNS),
            review_feed_df.selectExpr(*_REVIEW_COLUMNS),
        ]
    )


class ReviewMatcher(GroupSummary):
    """Maintains the join of reviews to ball messages, from the stream returned by :func:`combine_feeds`.

    Either side may arrive first. A review is listed as unmatched until its ball arrives, with no lateness limit.
    """

    group = ("match_id",)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        layout: PartitionLayout = MATCH_BLOCK_LAYOUT,
    ):
        super().__init__(spark, target, "matched_reviews", layout)

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        balls_df = distinct_rows(
            filter_not_null(messages_df, ["message_id", *BALL_KEY, "bowled_at"]),
            _MESSAGE_COLUMNS,
        )
        return match_reviews(
            distinct_rows(filter_not_null(messages_df, ["review_id"]), _REVIEW_COLUMNS),
            balls_df,
        )


def match_reviews(reviews_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Left join each review to all messages for its ball bowled up to ``DECISION_WINDOW`` before the decision.

    The join key includes a time bucket, so each review is compared only with messages close to it in time.
    """
    decision_bucket = time_bucket_index("decided_at", DECISION_WINDOW)
    bucketed_reviews_df = reviews_df.selectExpr(
        "*", f"explode(array({decision_bucket} - 1, {decision_bucket})) AS slot"
    )
    matched_df = (
        messages_df.selectExpr(
            "*", f"{time_bucket_index('bowled_at', DECISION_WINDOW)} AS slot"
        )
        .join(bucketed_reviews_df, [*BALL_KEY, "slot"])
        .filter(
            f"unix_micros(decided_at) - unix_micros(bowled_at) BETWEEN 0 AND {to_microseconds(DECISION_WINDOW)}"
        )
        .select("review_id", "message_id", "bowler", "wicket_kind")
    )
    return reviews_df.join(matched_df, "review_id", "left").select(
        "review_id",
        "message_id",
        "match_id",
        "review_by",
        "review_decision",
        "bowler",
        "wicket_kind",
    )
