"""Date-based train/holdout splits, and training, persistence and scoring of linear models."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creaseline.functions.cricket import IS_WICKET
from creaseline.functions.expressions import named_exprs
from creaseline.models.records import INNINGS_KEY, ball_records, match_records
from creaseline.models.windows import ORDER_IN_INNINGS, MatchWindows
from creaseline.operators.joins import join_broadcast_or_salted
from creaseline.sources.scratch import materialize

# Matches before this date are used for training; those on or after it are held out for scoring.
SCORING_START_DATE = date(2022, 1, 1)

# A fit that reaches this limit without converging raises an error and is not saved.
MAX_ITERATIONS = 1000


def get_matches_with_split(
    raw_df: DataFrame, columns: Sequence[str], scored_from: date
) -> DataFrame:
    """Return matches with a valid date, flagging those before ``scored_from`` as ``is_training``."""
    matches = match_records(raw_df, "dates_1", *columns).filter(
        "match_date IS NOT NULL"
    )
    return materialize(
        matches.selectExpr(
            "match_id", *columns, f"match_date < DATE '{scored_from}' AS is_training"
        )
    )


def get_balls_with_split(
    raw_df: DataFrame, columns: Sequence[str], matches: DataFrame
) -> DataFrame:
    """Join balls to matches from :func:`get_matches_with_split`, and add ``wickets_down`` before each ball."""
    balls = ball_records(
        raw_df.selectExpr("*", f"{IS_WICKET} AS is_wicket"), "is_wicket", *columns
    )
    joined_df = join_broadcast_or_salted(balls, matches, ["match_id"], "inner")
    cumulative_df = MatchWindows(raw_df).running(
        joined_df, INNINGS_KEY, ORDER_IN_INNINGS, fallen="int(is_wicket)"
    )
    return cumulative_df.select(
        "*", *named_exprs(wickets_down="fallen - int(is_wicket)")
    ).drop("fallen")


def with_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Assemble the ``features`` vector column, replacing nulls with 0."""
    feature_exprs = ", ".join(
        f"coalesce(double({feature}), 0D)" for feature in features
    )
    return df.withColumn("features", array_to_vector(expr(f"array({feature_exprs})")))


@dataclass(frozen=True)
class _Model:
    """Base class for a model that uses named feature expressions and is saved at ``path``."""

    path: str
    features: Mapping[str, str]

    def _described(self, df: DataFrame) -> DataFrame:
        return with_features(df, self.features.values())

    def _examples(self, df: DataFrame, label: str, prior_labels: int) -> DataFrame:
        """Build training examples, adding a zero-vector row per label below ``prior_labels`` so a fit always exists."""
        labels_df = df.sparkSession.range(prior_labels, numPartitions=1).toDF("label")
        prior_df = with_features(labels_df, ["0"] * len(self.features))
        training_df = self._described(df).selectExpr(
            f"double({label}) AS label", "features"
        )
        # Fitting makes many passes over its input; rebalancing computes the features once and evens out partitions.
        return training_df.unionByName(prior_df).hint("rebalance")


class Classifier(_Model):
    """Logistic regression."""

    def train(self, df: DataFrame, label: str, classes: int = 2) -> None:
        """Fit the model to convergence and save it. The label is a boolean or a class index below ``classes``."""
        estimator = LogisticRegression(regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-6)
        model = estimator.fit(self._examples(df, label, classes))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(
                f"The loss is still falling after {MAX_ITERATIONS} iterations"
            )
        model.save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Apply the saved model, adding class probabilities as ``chances`` and raw predictions as ``margins``."""
        scored_df = LogisticRegressionModel.load(self.path).transform(
            self._described(df)
        )
        vector_cols = {
            "chances": scored_df["probability"],
            "margins": scored_df["rawPrediction"],
        }
        return scored_df.withColumns(
            {name: vector_to_array(vector) for name, vector in vector_cols.items()}
        )


class Regressor(_Model):
    """Ridge regression, solved in one pass."""

    def train(self, df: DataFrame, label: str) -> None:
        """Fit the model to a numeric label and save it."""
        estimator = LinearRegression(regParam=0.5, solver="normal")
        estimator.fit(self._examples(df, label, prior_labels=1)).save(self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Apply the saved model, adding a ``prediction`` column."""
        return LinearRegressionModel.load(self.path).transform(self._described(df))
