"""Fit many small logistic regressions in parallel, one per group.

MLlib fits one model at a time, taking dozens of iterations. With only a few features, Newton's method
converges in under ten, each a single `groupBy` that aggregates the gradient and Hessian for all groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.functions.numbers import sigmoid
from cartcast.operators.skew import prepare_lookup_table
from cartcast.runtime import materialise, create_small_dataframe, union_all

# Coefficients are broadcast on every iteration, so groups are fitted in batches of this size.
GROUPS_PER_RUN = 10_000

_MAX_PASSES = 200
_TOLERANCE = 1e-13


def linear_margin(features: Sequence[str]) -> str:
    """Build the SQL margin expression for a row joined to its group's `coefficients` (intercept first)."""
    return " + ".join(
        f"coefficients[{i}] * {term}" for i, term in enumerate(["1D", *features])
    )


def minimise_log_loss(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    penalty: float = 0,
) -> DataFrame:
    """Return one row per group with the optimal `coefficients` and their `loss`. Group keys must be non-null.

    Each input row has weight `positive` for label 1 and `negative` for label 0. The loss is the weighted
    sum of log losses plus an L2 term: `penalty` times half the sum of the squared feature coefficients.
    """
    df = materialise(df.select(*group_cols, "positive", "negative", *features))
    groups_df = df.select(*group_cols).distinct()
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in groups_df.dtypes),
            "coefficients array<double>, loss double",
        ]
    )
    key_batches = batched(map(tuple, groups_df.toLocalIterator()), GROUPS_PER_RUN)
    result_dfs = [
        _fit_groups(df, features, group_cols, penalty, keys, schema)
        for keys in key_batches
    ]
    return union_all(
        result_dfs or [create_small_dataframe(df.sparkSession, [], schema)]
    )


def fit_balanced_per_group(
    counts_df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Fit the `logistic.fit_logistic` model per group and return `coefficients` for the unscaled features.

    Each row of `counts_df` represents `n` examples with the same `label` and non-null features. Groups
    with only one class are omitted.
    """
    totals_df = counts_df.groupBy(*group_cols).agg(
        *named_columns(
            {f"{x}_mean": f"sum(n * double({x})) / sum(n)" for x in features},
            size="sum(n)",
            ones="sum(n * label)",
        )
    )
    stddev_exprs = {
        f"{x}_spread": f"if(min({x}) < max({x}), sqrt(sum(n * pow({x} - {x}_mean, 2)) / sum(n)), 1D)"
        for x in features
    }
    two_class_df = prepare_lookup_table(totals_df.filter("ones > 0 AND ones < size"))
    stats_df = prepare_lookup_table(
        counts_df.join(two_class_df, list(group_cols))
        .groupBy(*totals_df.columns)
        .agg(*named_columns(stddev_exprs))
    )
    training_df = counts_df.join(stats_df, list(group_cols)).selectExpr(
        *group_cols,
        "label * n * (size / (2 * ones)) AS positive",
        "(1 - label) * n * (size / (2 * (size - ones))) AS negative",
        *[f"({x} - {x}_mean) / {x}_spread AS {x}" for x in features],
    )
    intercept = linear_margin([f"(-{x}_mean / {x}_spread)" for x in features])
    slopes = [
        f"coefficients[{i}] / {x}_spread" for i, x in enumerate(features, start=1)
    ]
    coefficients_df = minimise_log_loss(
        training_df, features, group_cols, penalty=1
    ).join(stats_df, list(group_cols))
    return coefficients_df.selectExpr(
        *group_cols, f"array({', '.join([intercept, *slopes])}) AS coefficients"
    )


@dataclass
class _OptimizerState:
    """Newton solver state for one group: the best coefficients so far and the candidate step."""

    point: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    settled: bool = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Halve the candidate step if it increased the loss; otherwise accept it and compute the next Newton step."""
        if loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
            return
        self.point, self.loss = self.point + self.step, loss
        self.step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.settled = -gradient @ self.step <= _TOLERANCE * loss


def _fit_groups(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    penalty: float,
    keys: Sequence[tuple],
    schema: str,
) -> DataFrame:
    terms = ["1D", *features]
    ridge = np.array([0.0] + [penalty] * len(features))
    upper_indices = np.triu_indices(len(terms))
    agg_exprs = named_columns(
        loss="sum(if(m < 0, positive, negative) * abs(m) + (positive + negative) * log1p(exp(-abs(m))))",
        gradient=f"array({', '.join(f'sum(slope * {x})' for x in terms)})",
        curvature=f"array({', '.join(f'sum(bend * {terms[i]} * {terms[j]})' for i, j in zip(*upper_indices, strict=True))})",
    )
    derivatives = named_columns(
        slope="(positive + negative) * p - positive",
        bend="(positive + negative) * p * (1 - p)",
    )
    states = {
        key: _OptimizerState(np.zeros(len(terms)), np.zeros(len(terms))) for key in keys
    }

    def build_candidates_df(group_keys: Sequence[tuple]) -> DataFrame:
        rows = [
            (*key, (states[key].point + states[key].step).tolist(), states[key].loss)
            for key in group_keys
        ]
        return create_small_dataframe(df.sparkSession, rows, schema)

    for _ in range(_MAX_PASSES):
        unconverged_keys = [key for key in keys if not states[key].settled]
        if not unconverged_keys:
            return build_candidates_df(keys)
        evaluated_df = (
            df.join(
                F.broadcast(build_candidates_df(unconverged_keys)), list(group_cols)
            )
            .selectExpr("*", f"{linear_margin(features)} AS m", f"{sigmoid('m')} AS p")
            .select("*", *derivatives)
        )
        for row in evaluated_df.groupBy(*group_cols).agg(*agg_exprs).collect():
            state = states[row[: len(group_cols)]]
            candidate = state.point + state.step
            hessian = np.zeros((len(terms), len(terms)))
            hessian[upper_indices] = hessian.T[upper_indices] = row.curvature
            state.advance(
                row.loss + ridge @ candidate**2 / 2,
                row.gradient + ridge * candidate,
                hessian + np.diag(ridge),
            )
    raise ArithmeticError(
        f"logistic regression did not settle within {_MAX_PASSES} passes"
    )
