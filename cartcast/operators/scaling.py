"""Imputation and scaling of numeric columns using statistics fitted on training data.

The statistics are exact. MLlib's scalers use the sample standard deviation and approximate, uninterpolated quantiles.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import finite_or_null
from cartcast.operators.quantiles import (
    unpivot_measures,
    rank_values,
    ranked_quantile,
    value_at,
)
from cartcast.sources.files import read_json, write_json

_MEDIAN = f"coalesce({ranked_quantile(0.5)}, 0D)"


@dataclass(frozen=True)
class FeatureScaling:
    """Scaling parameters for one feature. Missing or infinite values are imputed with `fill` before scaling."""

    feature: str
    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    def filled(self, expr: str | None = None) -> str:
        """Return SQL for the imputed value of the feature column, or of `expr` if given."""
        return f"coalesce({finite_or_null(expr or f'`{self.feature}`')}, {literals.double(self.fill)})"

    def scaled(self, expr: str | None = None) -> str:
        """Return SQL for the imputed and scaled value."""
        return f"(({self.filled(expr)} - {literals.double(self.center)}) / {literals.double(self.spread)})"


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters for a set of features."""

    scalings: tuple[FeatureScaling, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its imputed and scaled value."""
        return df.withColumns(
            {scaling.feature: F.expr(scaling.scaled()) for scaling in self.scalings}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics to a new JSON file."""
        write_json(spark, [asdict(scaling) for scaling in self.scalings], path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by `save`."""
        return cls(tuple(FeatureScaling(**fields) for fields in read_json(spark, path)))


def fit_standard_scaler(training: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit median imputation, then scaling by the mean and population standard deviation of the imputed data."""
    mean = "try_divide(amount_total, rank_total)"
    observed_stats = _aggregate_per_feature(
        training,
        features,
        fill=_MEDIAN,
        n_present="sum(n)",
        n_missing="max(missing_total)",
        mean=f"max({mean})",
        squares=f"sum(n * pow(value - {mean}, 2))",
        varies="count(value) > 1",
    )
    # Treat the imputed values as a second, zero-variance sample and pool it with the observed values.
    n_total = "(n_present + n_missing)"
    between_group_ss = f"pow(fill - mean, 2) * n_present * n_missing / {n_total}"
    statistics = observed_stats.selectExpr(
        "measure",
        "fill",
        f"if(varies, mean + (fill - mean) * n_missing / {n_total}, fill) AS center",
        f"if(varies, sqrt((squares + {between_group_ss}) / {n_total}), 0D) AS spread",
    )
    return _build_scaler(statistics, features)


def fit_mean_scaler(training: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a mean-imputing scaler in one pass without sorting. Scales like `fit_standard_scaler` on complete data."""
    values = [finite_or_null(f"`{name}`") for name in features]
    moments = training.selectExpr(
        *[f"array(avg({value}), stddev_pop({value}))" for value in values]
    ).first()
    fitted = zip(features, moments, strict=True)
    return Scaler(
        tuple(
            FeatureScaling(name, mean or 0.0, mean or 0.0, stddev or 1.0)
            for name, (mean, stddev) in fitted
        )
    )


def fit_robust_scaler(training: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit median imputation, then scaling by the median and interquartile range of the imputed data."""

    def imputed_value_at(position: str) -> str:
        # Imputation inserts copies of the median, which only shifts the positions of larger values.
        unshifted = value_at(position)
        shifted = value_at(f"({position} - missing_total)")
        return f"greatest(least({unshifted}, {_MEDIAN}), {shifted})"

    q25, q75 = (
        ranked_quantile(q, imputed_value_at, "rank_total + missing_total")
        for q in (0.25, 0.75)
    )
    statistics = _aggregate_per_feature(
        training, features, fill=_MEDIAN, center=_MEDIAN, spread=f"{q75} - {q25}"
    )
    return _build_scaler(statistics, features)


def _aggregate_per_feature(
    training: DataFrame, features: Sequence[str], **aggregates: str
) -> DataFrame:
    ranked = rank_values(unpivot_measures(training, features), "value", ["measure"])
    return ranked.groupBy("measure").agg(*named_columns(aggregates))


def _build_scaler(statistics: DataFrame, features: Sequence[str]) -> Scaler:
    """Build a scaler from fitted statistics. Zero spread defaults to 1; features with no training rows are not scaled."""
    fitted = {
        row.measure: FeatureScaling(
            row.measure, row.fill, row.center, row.spread or 1.0
        )
        for row in statistics.collect()
    }
    return Scaler(tuple(fitted.get(name, FeatureScaling(name)) for name in features))
