"""Summary statistics for competitions, formats and officials."""

from pyspark.sql import DataFrame

from creaseline.analytics.venues import individual_scores
from creaseline.functions.cricket import IS_BOUNDARY, IS_REGULAR_INNINGS
from creaseline.functions.expressions import named_exprs, total
from creaseline.models.dimensions import unpivot_officials
from creaseline.models.records import ball_records
from creaseline.operators.profile import distinct_sketch
from creaseline.operators.reshape import filter_not_null, union_all, unpivot_groups
from creaseline.sources.schemas import BALL_KEY

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def _rollup_level(*columns: str) -> str:
    """Build a SQL expression for the number of rollup columns a row is grouped by."""
    return (
        f"int({len(columns)} - "
        + " - ".join(f"grouping({column})" for column in columns)
        + ")"
    )


def phase_scoring_rollup(deliveries: DataFrame) -> DataFrame:
    """Aggregate scoring in powerplay, middle and death (last 20%) overs, with season, competition and grand totals."""
    columns = [
        "event_name",
        "season",
        "powerplay",
        "overs",
        "runs_total",
        "runs_batter",
        "wicket_kind",
    ]
    balls = ball_records(deliveries.filter(IS_REGULAR_INNINGS), *columns)
    phase = "CASE WHEN powerplay THEN 'powerplay' WHEN 5L * over_number >= 4L * overs THEN 'death' ELSE 'middle' END"
    rollup_columns = ["event_name", "season", "phase"]
    metrics = {
        "balls": "count(*)",
        "runs": total("runs_total"),
        "wickets": "count(wicket_kind)",
        "boundaries": f"count_if({IS_BOUNDARY})",
    }
    return (
        balls.selectExpr("*", f"{phase} AS phase")
        .groupBy(*rollup_columns, "match_id")
        .agg(*named_exprs(**metrics))
        .rollup(*rollup_columns)
        .agg(
            *named_exprs(
                level=_rollup_level(*rollup_columns), matches="count(DISTINCT match_id)"
            ),
            *named_exprs(**{metric: f"sum({metric})" for metric in metrics}),
        )
        .selectExpr(
            "level",
            *rollup_columns,
            "matches",
            *metrics,
            "6 * runs / balls AS run_rate",
        )
    )


def participation_sketches(deliveries: DataFrame) -> DataFrame:
    """Return delivery counts and mergeable HLL sketches of batters, bowlers and matchups per competition season."""
    return (
        filter_not_null(deliveries, ["batter", "bowler"])
        .groupBy("event_name", "season")
        .agg(
            *named_exprs(
                deliveries="count(*)",
                batters=distinct_sketch("batter"),
                bowlers=distinct_sketch("bowler"),
                matchups=distinct_sketch("batter", "bowler"),
            )
        )
    )


def approx_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per season, per competition and overall by merging :func:`participation_sketches`.

    A season may have multiple sketch rows, so sketches from a new extract can simply be appended.
    """
    rollup_columns = ["event_name", "season"]
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("batters", "bowlers", "matchups")
    }
    return (
        sketches.rollup(*rollup_columns)
        .agg(
            *named_exprs(
                level=_rollup_level(*rollup_columns),
                deliveries="sum(deliveries)",
                **estimates,
            )
        )
        .select("level", *rollup_columns, "deliveries", *estimates)
    )


def approx_score_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute approximate percentiles of individual scores and strike rates per format and gender."""
    group_columns = ["match_type", "gender"]
    metrics = [("'runs'", "double(runs)"), ("'strike_rate'", "100 * runs / balls")]
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    return (
        unpivot_groups(
            individual_scores(deliveries, *group_columns),
            ["metric", "value"],
            metrics,
            keep=group_columns,
        )
        .groupBy(*group_columns, "metric")
        .agg(
            *named_exprs(
                knocks="count(*)",
                marks=f"percentile_approx(value, array({probabilities}), {_PERCENTILE_ACCURACY})",
            )
        )
        .transform(
            unpivot_groups,
            ["percentile", "knocks", "value"],
            [
                (str(percentile), "knocks", f"marks[{index}]")
                for index, percentile in enumerate(PERCENTILES)
            ],
            keep=[*group_columns, "metric"],
        )
    )


def official_records(deliveries: DataFrame) -> DataFrame:
    """Count each official's matches by role, and their on-field decisions that were reviewed and overturned."""
    roles = {
        "umpire": "Umpire",
        "tv": "TV Umpire",
        "reserve": "Reserve Umpire",
        "referee": "Referee",
    }
    appointments = (
        unpivot_officials(filter_not_null(deliveries, ["match_id"]))
        .drop("official_name")
        .distinct()
    )
    reviewed_decisions = unpivot_groups(
        filter_not_null(deliveries, [*BALL_KEY, "review_umpire"]),
        ["official_id"],
        [
            [f"if(review_umpire = {column}, {column}_id, NULL)"]
            for column in ("umpire_1", "umpire_2")
        ],
        keep=[*BALL_KEY, "review_decision"],
    )
    reviews = (
        filter_not_null(reviewed_decisions, ["official_id"])
        .groupBy("official_id", *BALL_KEY)
        .agg(*named_exprs(is_overturned="count_if(review_decision = 'upheld') > 0"))
    )
    return (
        union_all([appointments, reviews])
        .groupBy("official_id")
        .agg(
            *named_exprs(
                **{
                    f"{prefix}_matches": f"count_if(official_role = '{role}')"
                    for prefix, role in roles.items()
                }
            ),
            *named_exprs(
                reviews="count(is_overturned)", overturned="count_if(is_overturned)"
            ),
        )
        .selectExpr("*", "try_divide(overturned, reviews) AS overturn_rate")
    )
