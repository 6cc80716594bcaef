"""Linear model representation used for persistence, scoring and explanation."""

from dataclasses import asdict, dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.operators.scaling import FeatureScaling
from cartcast.sources.schema import require_columns


@dataclass(frozen=True)
class Term(FeatureScaling):
    """A feature's imputation and scaling parameters, and the coefficient applied to its scaled value."""

    weight: float = 0.0


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose margin is `intercept` plus the weighted sum of the scaled features."""

    intercept: float
    terms: tuple[Term, ...]

    SCHEMA: ClassVar[str] = (
        "intercept double, "
        "terms array<struct<feature string, fill double, center double, spread double, weight double>>"
    )

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Deserialise a model from a saved row."""
        return cls(row.intercept, tuple(Term(**term.asDict()) for term in row.terms))

    def to_row(self) -> tuple[Any, ...]:
        """Serialise the model to a tuple matching `SCHEMA`."""
        return self.intercept, [asdict(term) for term in self.terms]

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's input columns."""
        return tuple(term.feature for term in self.terms)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the `margin` column."""
        require_columns(df.columns, self.features, "the table to be scored")
        term_exprs = [
            f"{literals.double(term.weight)} * {term.scaled()}" for term in self.terms
        ]
        return df.withColumn(
            "margin", F.expr(" + ".join([literals.double(self.intercept), *term_exprs]))
        )
