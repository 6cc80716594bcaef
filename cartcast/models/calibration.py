"""Platt scaling: calibrate model scores to match observed purchase rates (Platt, 1999)."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import sigmoid
from cartcast.models.base import predict
from cartcast.models.grouped_logistic import minimise_log_loss
from cartcast.models.sequence import SequenceModel
from cartcast.operators.skew import prepare_lookup_table
from cartcast.operators.splits import DEFAULT_NUM_FOLDS, ClassCounts
from cartcast.runtime import map_concurrently, materialise, union_all
from cartcast.sources.files import read_json, write_json


def fit_sigmoids(scores_df: DataFrame, group_col: str) -> DataFrame:
    """Fit a sigmoid (`slope`, `intercept`) mapping `score` to `label` for each group that has both classes.

    Labels are smoothed towards 0.5, less so in larger groups, which keeps the fit finite even when
    the classes are perfectly separable. `loss` is the mean cross-entropy against the smoothed labels.
    `n_scores` is the number of distinct scores; if there is only one, the slope is 0.
    """
    score_counts_df = materialise(
        scores_df.groupBy(group_col, "score").agg(
            *named_columns(ones="count_if(label = 1)", zeros="count_if(label = 0)")
        )
    )
    summary_aggs = named_columns(
        n_ones="sum(ones)",
        n_zeros="sum(zeros)",
        n_scores="count(*)",
        lowest="min(score)",
    )
    range_aggs = named_columns(width="if(count(*) > 1, max(score) - min(score), 1D)")
    stats_df = prepare_lookup_table(
        score_counts_df.groupBy(group_col)
        .agg(*summary_aggs, *range_aggs)
        .filter("n_ones > 0 AND n_zeros > 0")
    )
    # Min-max scale the scores to [0, 1] to avoid losing precision when their range is narrow.
    training_df = score_counts_df.join(stats_df, group_col).selectExpr(
        group_col,
        "(score - lowest) / width AS x",
        "ones * ((n_ones + 1) / (n_ones + 2)) + zeros / (n_zeros + 2) AS positive",
        "zeros * ((n_zeros + 1) / (n_zeros + 2)) + ones / (n_ones + 2) AS negative",
    )
    return stats_df.join(
        minimise_log_loss(training_df, ["x"], [group_col]), group_col
    ).selectExpr(
        group_col,
        "n_ones + n_zeros AS n_rows",
        "n_scores",
        "coefficients[1] / width AS slope",
        "coefficients[0] - coefficients[1] * lowest / width AS intercept",
        "loss / (n_ones + n_zeros) AS loss",
    )


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble of cross-validation models, each with a slope and intercept fitted on its held-out fold.

    `score` names the model output to calibrate: `margin` or `probability`.
    """

    members: tuple[tuple[SequenceModel, float, float], ...]
    score: str = "margin"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        metadata = read_json(spark, f"{path}/calibration.json")
        sigmoids = enumerate(metadata["sigmoids"])
        members = (
            (SequenceModel.load(spark, f"{path}/member-{i}"), *params)
            for i, params in sigmoids
        )
        return cls(tuple(members), metadata["score"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ensemble members and their sigmoid parameters to a new directory."""
        indices = range(len(self.members))
        map_concurrently(
            spark,
            lambda i: self.members[i][0].save(spark, f"{path}/member-{i}"),
            indices,
        )
        sigmoids = [params for _, *params in self.members]
        write_json(
            spark,
            {"score": self.score, "sigmoids": sigmoids},
            f"{path}/calibration.json",
        )

    def with_member_output(self, fold: int, df: DataFrame) -> DataFrame:
        """Add `raw_probability` and `calibrated_probability` from the member trained with `fold` held out."""
        model, slope, intercept = self.members[fold]
        calibrated_expr = sigmoid(
            f"{literals.double(slope)} * {self.score} + {literals.double(intercept)}"
        )
        output_exprs = (
            "probability AS raw_probability",
            f"{calibrated_expr} AS calibrated_probability",
        )
        return predict(model, df).selectExpr(*df.columns, *output_exprs)

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the mean calibrated probability across the ensemble members."""
        summed_df = df.withColumn("calibrated_sum", F.lit(0.0))
        for fold in range(len(self.members)):
            scored_df = self.with_member_output(fold, summed_df)
            summed_df = scored_df.selectExpr(
                *df.columns, "calibrated_sum + calibrated_probability AS calibrated_sum"
            )
        return summed_df.selectExpr(
            *df.columns, f"calibrated_sum / {len(self.members)} AS {output_col}"
        )


def fit_calibrated(
    examples: DataFrame,
    fit_model: Callable[[DataFrame], SequenceModel],
    n_folds: int = DEFAULT_NUM_FOLDS,
    score: str = "margin",
) -> CalibratedModel:
    """Fit and calibrate one model per stratified `fold`. Raises if either class has fewer than `n_folds` examples."""
    ClassCounts.of(examples).require_both(at_least=n_folds)
    models = map_concurrently(
        examples.sparkSession,
        lambda fold: fit_model(examples.filter(f"fold != {fold}")),
        range(n_folds),
    )
    out_of_fold_df = union_all(
        predict(model, examples.filter(f"fold = {fold}"))
        for fold, model in enumerate(models)
    )
    sigmoids = fit_sigmoids(
        out_of_fold_df.selectExpr("fold", "label", f"{score} AS score"), "fold"
    ).collect()
    return CalibratedModel(
        tuple((models[row.fold], row.slope, row.intercept) for row in sorted(sigmoids)),
        score,
    )
