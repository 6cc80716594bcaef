"""Class-balanced logistic regression, using Newton's method for a few features and MLlib for many.

The objective is the summed log loss plus an L2 penalty (half the sum of the squared coefficients,
excluding the intercept), with each class given half of the total weight. Duplicate examples are
first aggregated into a single weighted row, which leaves the objective unchanged.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.models.base import repartition_for_training
from cartcast.models.grouped_logistic import minimise_log_loss
from cartcast.models.linear import LinearModel, Term
from cartcast.operators.encoding import ENCODED_COLUMNS, sparse_vector
from cartcast.operators.scaling import Scaler, fit_standard_scaler
from cartcast.operators.splits import ClassCounts
from cartcast.runtime import materialise

MAX_ITERATIONS = 1000

# Limit task overhead: each task returns a result every iteration, and this many sparse rows take only milliseconds.
_ROWS_PER_PASS_TASK = 500_000


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    fit_scaler: Callable[[DataFrame, Sequence[str]], Scaler] = fit_standard_scaler,
) -> LinearModel:
    """Fit a model on a few numeric features, imputed and standardised. Raises unless both classes are present."""
    class_counts = ClassCounts.of(examples).require_both()
    scaler = fit_scaler(examples, features)
    training_df = scaler.transform(
        _aggregate_duplicates(examples, class_counts, features)
    ).selectExpr(
        "0 AS model",
        "label * weight AS positive",
        "(1 - label) * weight AS negative",
        *features,
    )
    intercept, *weights = (
        minimise_log_loss(training_df, features, ["model"], penalty=1)
        .first()
        .coefficients
    )
    terms = (
        Term(**asdict(scaling), weight=weight)
        for scaling, weight in zip(scaler.scalings, weights, strict=True)
    )
    return LinearModel(intercept, tuple(terms))


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic regression on encoded examples. Coefficients cover the numeric features, then the indicator slots."""

    fitted: LogisticRegressionModel

    @classmethod
    def fit(cls, encoded_df: DataFrame, n_features: int) -> Self:
        """Fit on encoded examples with `n_features` features (numeric plus slots). Raises unless both classes are present."""
        key_cols = ["label", *ENCODED_COLUMNS]
        # Materialise once, since every evaluation of the encoded examples sends their slot tables through the driver.
        counts_df = materialise(encoded_df.groupBy(*key_cols).count())
        class_counts = ClassCounts.of(counts_df, weight="count").require_both()
        weighted_df = counts_df.selectExpr(
            *key_cols, f"count * {class_counts.balanced_weight} AS weight"
        )
        training_df = repartition_for_training(
            weighted_df,
            class_counts.total,
            key_cols,
            sparse_vector(n_features),
            keep=["weight"],
        )
        training_df = training_df.coalesce(
            math.ceil(training_df.count() / _ROWS_PER_PASS_TASK)
        )
        # MLlib averages the loss over the total weight, so scale the penalty down by the same factor.
        estimator = LogisticRegression(
            featuresCol="inputs",
            weightCol="weight",
            rawPredictionCol="raw",
            regParam=1 / class_counts.total,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        return cls(
            estimator.fit(training_df).setProbabilityCol("").setPredictionCol("")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(LogisticRegressionModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted model to a new directory."""
        self.fitted.write().session(spark).save(path)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the `margin` column to encoded examples."""
        scored_df = self.fitted.transform(
            df.withColumn("inputs", sparse_vector(self.fitted.numFeatures))
        )
        return scored_df.select(
            *df.columns, vector_to_array(F.col("raw"))[1].alias("margin")
        )


def _aggregate_duplicates(
    examples: DataFrame, class_counts: ClassCounts, columns: Sequence[str]
) -> DataFrame:
    return examples.groupBy("label", *columns).agg(
        *named_columns(weight=f"count(*) * {class_counts.balanced_weight}")
    )
