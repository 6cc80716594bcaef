"""Feature encoding: one-hot encode categorical columns and scale numeric columns.

An *encoded* example has `measures`, an array of scaled numeric features, and a sparse one-hot vector
stored as `slots` (ascending indices) and `weights` (values). Real examples have weights of 1;
synthetic examples may be interpolated between two categories.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.functions import named_columns
from cartcast.operators.ranking import add_row_numbers
from cartcast.operators.scaling import Scaler, fit_robust_scaler
from cartcast.operators.skew import JOIN_SIDE_BYTES, join_lookup_table
from cartcast.runtime import materialise, run_concurrently

ENCODED_COLUMNS = ("measures", "slots", "weights")


def sparse_vector(size: int, slots: str = "slots", weights: str = "weights") -> Column:
    """Build an MLlib sparse vector of length `size`, with numeric features followed by one-hot features.

    Spark SQL has no sparse vector constructor, but `from_json` can build one without leaving the JVM.
    """
    indices = f"concat(transform(measures, (x, i) -> i), transform({slots}, slot -> slot + size(measures)))"
    vector_struct = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', concat(measures, {weights}))"
    vector_json = F.expr(f"to_json(named_struct('vector', {vector_struct}))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


@dataclass(frozen=True)
class Indicators:
    """Mapping from each categorical value seen in training to its one-hot index (slot).

    Sequence columns have unbounded cardinality, so the mapping is kept as a DataFrame with one row
    per slot: the `source` column's position, the value under that column's name, and `slot`.
    `n_bytes` holds the lookup size per source, so small lookups are broadcast even if others are too large.
    """

    table: DataFrame
    n_slots: int
    n_bytes: Mapping[int, int]

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Create an index from a stored slot table, computing its row count and size per source."""
        sizes = (
            table.groupBy("source")
            .agg(*named_columns(n="count(*)", n_bytes=JOIN_SIDE_BYTES))
            .collect()
        )
        return cls(
            table,
            sum(row.n for row in sizes),
            {row.source: row.n_bytes for row in sizes},
        )

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], drop_if_binary: bool = False
    ) -> Self:
        """Assign zero-based indices to distinct non-null values, ordered by column and then by value.

        With `drop_if_binary`, a column with exactly two values gets a slot only for the greater one.
        """
        values = (
            train_df.selectExpr(
                *columns, f"explode(sequence(0, {len(columns) - 1})) AS source"
            )
            .selectExpr(
                "source",
                *[
                    f"if(source = {i}, {name}, NULL) AS {name}"
                    for i, name in enumerate(columns)
                ],
            )
            .dropna(how="all", subset=list(columns))
            .distinct()
        )
        if drop_if_binary:
            cardinalities = values.groupBy("source").agg(
                *named_columns(
                    n="count(*)", lowest=f"min(struct({', '.join(columns)}))"
                )
            )
            values = values.subtract(
                cardinalities.filter("n = 2").select("source", "lowest.*")
            )
        values = materialise(values)
        return cls.of(
            add_row_numbers(
                values, ["source", *columns], "slot", start=0, n_rows=values.count()
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        return cls.of(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the index to a new Parquet table."""
        self.table.write.parquet(path)

    @property
    def columns(self) -> list[str]:
        """Names of the indexed categorical columns."""
        return [name for name in self.table.columns if name not in ("source", "slot")]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<column>_slot` for each indexed column. Values not seen in training map to null."""
        for source, name in enumerate(self.columns):
            lookup = self.table.filter(f"source = {source}").selectExpr(
                name, f"int(slot) AS {name}_slot"
            )
            df = join_lookup_table(
                df, lookup, name, "left", self.n_bytes.get(source, 0)
            )
        return df


@dataclass(frozen=True)
class Encoder:
    """Applies one-hot encoding to categorical columns and robust scaling to numeric columns."""

    indicators: Indicators
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        categorical_columns: Sequence[str],
        numeric_columns: Sequence[str],
    ) -> Self:
        """Fit the one-hot index and the scaler's medians and ranges on the training data."""
        indicators, scaler = run_concurrently(
            train_df.sparkSession,
            lambda: Indicators.fit(train_df, categorical_columns),
            lambda: fit_robust_scaler(train_df, numeric_columns),
        )
        return cls(indicators, scaler)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load an encoder written by `save`."""
        return cls(
            Indicators.load(spark, f"{directory}/slots"),
            Scaler.load(spark, f"{directory}/scaler.json"),
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the one-hot index and scaler statistics to `directory`."""
        self.indicators.save(f"{directory}/slots")
        self.scaler.save(spark, f"{directory}/scaler.json")

    @property
    def measure_names(self) -> list[str]:
        """Names of the numeric features, in the order they appear in `measures`."""
        return [scaling.feature for scaling in self.scaler.scalings]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `measures`, `slots` and `weights` columns."""
        slot_columns = [f"{name}_slot" for name in self.indicators.columns]
        scaled_exprs = ", ".join(scaling.scaled() for scaling in self.scaler.scalings)
        return (
            self.indicators.transform(df)
            .selectExpr(
                "*",
                f"array({scaled_exprs}) AS measures",
                f"array_compact(array({', '.join(slot_columns)})) AS slots",
            )
            .selectExpr("*", "array_repeat(1D, size(slots)) AS weights")
            .drop(*slot_columns)
        )
