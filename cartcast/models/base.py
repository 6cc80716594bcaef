"""Shared model interface and helpers for training and prediction."""

import math
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.functions.numbers import sigmoid
from cartcast.runtime import materialise
from cartcast.settings import DECISION_THRESHOLD

# Round margins before comparing them so that floating-point summation order cannot break ties.
RANKING_SCORE = "round(margin, 9)"

# The assembled MLlib feature vector column. If it is absent, tree models read one column per feature.
INPUTS = "inputs"

_MIN_ROWS_PER_TASK = 2_500
_MAX_ROWS_PER_TASK = 500_000

# MLlib trees cache four bytes per feature per row, even for sparse vectors, so this is 128 MB.
_MAX_VALUES_PER_TASK = 32_000_000


class Model(Protocol):
    """Interface for models that predict the log-odds of a purchase."""

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add `margin`, the log-odds of label 1, resolving features by column name."""


type Fit = Callable[[DataFrame], Model]


def apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Set the `threshold` and `prediction` columns, predicting 1 where `probability >= threshold`."""
    threshold_literal = literals.double(threshold)
    return scored_df.drop("threshold", "prediction").selectExpr(
        "*",
        f"{threshold_literal} AS threshold",
        f"int(probability >= {threshold_literal}) AS prediction",
    )


def predict(
    model: Model, df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add `margin`, `probability`, `threshold` and `prediction`."""
    return apply_threshold(
        model.with_margin(df).withColumn("probability", F.expr(sigmoid("margin"))),
        threshold,
    )


def repartition_for_training(
    examples: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    feature_vector: Column,
    keep: Sequence[str] = (),
    width: int = 1,
) -> DataFrame:
    """Checkpoint `label`, the feature vector and the `keep` columns with deterministic partitioning and order.

    MLlib samples per partition and makes hundreds of passes. A deterministic layout makes its results
    reproducible, and preassembled vectors in few partitions keep each pass over a small table fast.
    `width` is the number of values held per row during training; wider rows get more partitions.
    """
    partitions_for_width = math.ceil(n_rows * width / _MAX_VALUES_PER_TASK)
    n_partitions = max(
        math.isqrt(n_rows // _MIN_ROWS_PER_TASK),
        n_rows // _MAX_ROWS_PER_TASK,
        partitions_for_width,
        1,
    )
    partitioned_df = (
        examples.repartition(n_partitions, *keys)
        if n_partitions > 1
        else examples.repartition(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys)
    return materialise(
        sorted_df.select(
            F.col("label").cast("double"), feature_vector.alias(INPUTS), *keep
        )
    )
