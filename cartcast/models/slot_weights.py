"""Registry and serving representation of the logistic regression model for category visits."""

from dataclasses import asdict, dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, Row

from cartcast.models.linear import LinearModel, Term
from cartcast.operators.encoding import Encoder
from cartcast.operators.sequences import seq_key
from cartcast.operators.skew import join_lookup_table
from cartcast.runtime import create_small_dataframe

_CATEGORY_SLOT_SCHEMA = "slot int, category_id bigint, weight double"
_SEQ_SLOT_SCHEMA = "slot int, seq string, weight double"


@dataclass(frozen=True)
class SlotWeights:
    """A model that adds the weights for a visit's `category_id` and `seq` to the margin from `measures`.

    Each slot is an (index, value, weight) tuple. Values without a slot contribute 0.
    """

    measures: LinearModel
    category_slots: tuple[tuple[int, int, float], ...]
    seq_slots: tuple[tuple[int, str, float], ...]

    SCHEMA: ClassVar[str] = (
        f"{LinearModel.SCHEMA}, category_slots array<struct<{_CATEGORY_SLOT_SCHEMA}>>, seq_slots array<struct<{_SEQ_SLOT_SCHEMA}>>"
    )

    @classmethod
    def of(cls, encoder: Encoder, intercept: float, coefficients: list[float]) -> Self:
        """Build a model from an encoder and its fitted coefficients (numeric features first, then slots)."""
        scalings = encoder.scaler.scalings
        slot_rows = encoder.indicators.table.orderBy("slot").collect()
        terms = (
            Term(**asdict(scaling), weight=coefficients[i])
            for i, scaling in enumerate(scalings)
        )
        slot_weights = coefficients[len(scalings) :]
        slots_by_column = (
            tuple(
                (row.slot, row[name], slot_weights[row.slot])
                for row in slot_rows
                if row[name] is not None
            )
            for name in ("category_id", "seq")
        )
        return cls(LinearModel(intercept, tuple(terms)), *slots_by_column)

    @classmethod
    def from_row(cls, row: Row) -> Self:
        """Deserialise a model from a saved row."""
        return cls(
            LinearModel.from_row(row),
            tuple(map(tuple, row.category_slots)),
            tuple(map(tuple, row.seq_slots)),
        )

    def to_row(self) -> tuple[Any, ...]:
        """Serialise the model to a tuple matching `SCHEMA`."""
        return *self.measures.to_row(), list(self.category_slots), list(self.seq_slots)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the `margin` column to raw visits."""
        category_weights_df = create_small_dataframe(
            df.sparkSession, self.category_slots, _CATEGORY_SLOT_SCHEMA
        )
        seq_weights_df = create_small_dataframe(
            df.sparkSession, self.seq_slots, _SEQ_SLOT_SCHEMA
        )
        joined_df = join_lookup_table(
            df,
            category_weights_df.selectExpr("category_id", "weight AS of_category"),
            "category_id",
            "left",
        )
        joined_df = join_lookup_table(
            joined_df,
            seq_weights_df.selectExpr(f"{seq_key('seq')} AS seq", "weight AS of_seq"),
            "seq",
            "left",
        )
        terms = (
            Term("of_category", weight=1.0),
            Term("of_seq", weight=1.0),
            *self.measures.terms,
        )
        return (
            LinearModel(self.measures.intercept, terms)
            .with_margin(joined_df)
            .select(*df.columns, "margin")
        )
