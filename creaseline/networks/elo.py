"""Monthly Elo ratings of teams.

Months must be processed sequentially, so each is one distributed step over its own matches. A team's new rating is
written once, keyed by the next month in which the team plays, so inactive teams need no processing.
"""

from pyspark.sql import DataFrame

from creaseline.functions.expressions import named_exprs
from creaseline.models.records import unpivot_match_sides, match_records
from creaseline.operators.joins import JoinFunction, choose_join_strategy
from creaseline.sources.scratch import materialize, scratch_scope, temporary_folder

START_RATING = 1500.0
K_FACTOR = 32
RATING_SCALE = 400

_RATINGS_SCHEMA = "team string, month_start date, next_month date, matches bigint, rating double, next_year int"


def team_elo_ratings(raw: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every month in which it played.

    Expected scores use the ratings at the start of the month, and each update is proportional to the
    team's mean difference between actual and expected score. Matches without a winner count only if tied.
    """
    spark = raw.sparkSession
    reader = spark.read.schema(_RATINGS_SCHEMA)
    ratings = reader.parquet()
    with temporary_folder(spark) as ratings_dir:
        with scratch_scope(spark):
            results = materialize(_aggregate_monthly_results(raw))
            join_fn = choose_join_strategy(results)
            # Sort by month before materializing so that each month's filter can skip the other months' data.
            schedule = materialize(
                _with_next_month(results, join_fn).orderBy(
                    "month_start", "team", "opponent"
                )
            )
            for (month,) in sorted(schedule.select("month_start").distinct().collect()):
                prior_ratings = ratings.filter(
                    f"next_year = {month.year} AND next_month = DATE '{month}'"
                )
                month_results = schedule.filter(f"month_start = DATE '{month}'")
                updated_ratings = _update_ratings(
                    month_results, prior_ratings.select("team", "rating"), join_fn
                )
                updated_ratings.write.partitionBy("next_year").parquet(
                    ratings_dir, mode="append"
                )
                ratings = reader.parquet(ratings_dir)
        return materialize(ratings.drop("next_month", "next_year"))


def _aggregate_monthly_results(raw: DataFrame) -> DataFrame:
    """Return the match count and total score per month, team and opponent."""
    matches = match_records(
        raw, "dates_1", "team_1", "team_2", "winner", "match_result"
    ).filter(
        "match_date IS NOT NULL AND team_1 != team_2 AND (winner IN (team_1, team_2) OR match_result = 'tie')"
    )
    score_expr = "CASE winner WHEN team THEN 1D WHEN opponent THEN 0D ELSE 0.5D END"
    return (
        unpivot_match_sides(matches)
        .groupBy(
            *named_exprs(month_start="trunc(match_date, 'month')"), "team", "opponent"
        )
        .agg(*named_exprs(matches="count(*)", score=f"sum({score_expr})"))
    )


def _with_next_month(results: DataFrame, join_fn: JoinFunction) -> DataFrame:
    team_months = results.select("team", "month_start").distinct()
    next_months = team_months.select(
        "*",
        *named_exprs(
            next_month="lead(month_start) OVER (PARTITION BY team ORDER BY month_start)"
        ),
    )
    return join_fn(results, next_months, team_months.columns)


def _update_ratings(
    results: DataFrame, ratings: DataFrame, join_fn: JoinFunction
) -> DataFrame:
    """Compute new ratings from one month's results. Teams missing from ``ratings`` default to ``START_RATING``."""
    joined = join_fn(
        join_fn(results, ratings, ["team"]),
        ratings.toDF("opponent", "opposing"),
        ["opponent"],
    )
    team_rating, opponent_rating = (
        f"nvl({column}, {START_RATING}D)" for column in ("rating", "opposing")
    )
    expected_score = f"matches / (1 + power(10, ({opponent_rating} - {team_rating}) / {RATING_SCALE}))"
    return joined.groupBy("team", "month_start", "next_month").agg(
        *named_exprs(
            matches="sum(matches)",
            rating=f"max({team_rating}) + {K_FACTOR} * sum(score - {expected_score}) / sum(matches)",
            next_year="year(next_month)",
        )
    )
