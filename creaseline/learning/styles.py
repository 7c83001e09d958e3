"""Batting style features, similarity search and clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from creaseline.functions.expressions import named_exprs
from creaseline.learning.training import with_features
from creaseline.models.records import ball_records
from creaseline.operators.neighbours import find_nearest_neighbours
from creaseline.operators.reshape import filter_not_null
from creaseline.session import run_concurrently
from creaseline.sources.scratch import materialize
from creaseline.sources.table import Table

MIN_BALLS = 30

# Each style feature is the fraction of a batter's balls that satisfy its condition.
STYLE = {
    "dot_share": "runs_batter = 0",
    "run_share": "runs_batter BETWEEN 1 AND 3",
    "four_share": "runs_batter = 4",
    "six_share": "runs_batter = 6",
}


def batter_styles(raw_df: DataFrame) -> DataFrame:
    """Compute the ball count and style features of each batter who has faced at least ``MIN_BALLS`` balls."""
    columns = ["batter", "runs_batter"]
    share_exprs = {
        name: f"count_if({condition}) / count(*)" for name, condition in STYLE.items()
    }
    return materialize(
        filter_not_null(ball_records(raw_df, *columns), columns)
        .groupBy("batter")
        .agg(*named_exprs(balls="count(*)", **share_exprs))
        .filter(f"balls >= {MIN_BALLS}")
    )


def similar_batters(styles: DataFrame, k: int = 5) -> DataFrame:
    """Find each batter's ``k`` nearest neighbours by style. The search is exact."""
    return find_nearest_neighbours(styles, "batter", list(STYLE), k).withColumnRenamed(
        "neighbour", "similar_batter"
    )


def batter_style_clusters(
    styles: DataFrame, centroids_table: Table, k: int = 5, num_seeds: int = 3
) -> DataFrame:
    """Add each batter's k-means ``cluster``, and write each cluster's size and centroid to ``centroids_table``.

    k-means can converge to a poor local optimum, so one model is fitted per seed and the lowest-cost one is used.
    """
    if styles.isEmpty():
        clustered_df = styles.selectExpr("*", "0 AS cluster")
    else:
        features_df = with_features(styles, STYLE)
        estimators = [
            KMeans(k=k, seed=seed, maxIter=100, tol=1e-3) for seed in range(num_seeds)
        ]
        models = run_concurrently(
            styles.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered_df = best_model.transform(features_df).selectExpr(
            *styles.columns, "prediction AS cluster"
        )
    mean_exprs = {name: f"avg({name})" for name in STYLE}
    centroids_table.replace(
        clustered_df.groupBy("cluster").agg(
            *named_exprs(batters="count(*)", **mean_exprs)
        )
    )
    return clustered_df
