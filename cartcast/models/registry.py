"""Model registry: one Parquet table per model type, with one row per version."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartcast.models.linear import LinearModel
from cartcast.models.slot_weights import SlotWeights
from cartcast.models.trees import TreeEnsemble
from cartcast.runtime import create_small_dataframe
from cartcast.sources.files import exists, is_file
from cartcast.sources.tables import table_path

# A version is the UTC save timestamp, formatted to sort lexicographically.
VERSION_FORMAT = "%Y%m%d_%H%M%S"

# The feature set computed at scoring time, and the default for versions saved without one.
PRODUCTION_FEATURES = "base"


class ModelNotFoundError(LookupError):
    """Raised when a registry is empty or does not contain the requested version."""


@dataclass(frozen=True)
class SavedModel[M]:
    """A model with its registry ID and version."""

    model_id: int
    saved_as: str
    model: M


@dataclass(frozen=True)
class ModelRegistry[M: (TreeEnsemble, LinearModel, SlotWeights)]:
    """Versioned storage for one model type (`kind`) and `feature_set`, backed by the table at `path`.

    Writes are append-only. A single-file table cannot be appended to, so later versions are written
    to a sibling directory and both paths are read together. IDs are unique across feature sets.
    """

    spark: SparkSession
    path: str
    kind: type[M]
    feature_set: str = PRODUCTION_FEATURES

    def table(self) -> DataFrame:
        """Return one row per saved version for this feature set."""
        if not exists(self.spark, self.path):
            raise ModelNotFoundError(f"no model has been saved in {self.path}")
        return self._of_all_sets().filter(
            F.coalesce("feature_set", F.lit(PRODUCTION_FEATURES)) == self.feature_set
        )

    def is_empty(self) -> bool:
        """Return True if there is no version to load."""
        return not exists(self.spark, self.path) or self.table().isEmpty()

    def save(self, model: M, at: datetime | None = None) -> SavedModel[M]:
        """Append a new version, creating the table if it does not exist."""
        max_id = (
            self._of_all_sets().selectExpr("max(model_id)").first()[0]
            if exists(self.spark, self.path)
            else None
        )
        saved_model = SavedModel(
            (max_id or 0) + 1, (at or datetime.now(UTC)).strftime(VERSION_FORMAT), model
        )
        row = (
            saved_model.model_id,
            saved_model.saved_as,
            self.feature_set,
            *model.to_row(),
        )
        output_path = self._additions if is_file(self.spark, self.path) else self.path
        create_small_dataframe(self.spark, [row], self._schema).write.mode(
            "append"
        ).parquet(output_path)
        return saved_model

    def load(self, version: str | None = None) -> SavedModel[M]:
        """Load the given version, or the latest by default. Ties within the same second resolve to the highest ID."""
        candidates_df = (
            self.table()
            if version is None
            else self.table().filter(F.col("saved_as") == version)
        )
        row = candidates_df.orderBy(F.desc("saved_as"), F.desc("model_id")).first()
        if row is None:
            requested = f"version {version}" if version else "model"
            raise ModelNotFoundError(
                f"{self.path} holds no {requested} for the {self.feature_set} features"
            )
        return self._read(row)

    def load_all(self) -> Iterator[SavedModel[M]]:
        """Iterate over all versions, fetching one file at a time."""
        return map(self._read, self.table().toLocalIterator())

    @property
    def _schema(self) -> str:
        return (
            f"model_id bigint, saved_as string, feature_set string, {self.kind.SCHEMA}"
        )

    @property
    def _additions(self) -> str:
        return f"{self.path.removesuffix('.parquet')}.added.parquet"

    def _of_all_sets(self) -> DataFrame:
        paths = [
            path for path in (self.path, self._additions) if exists(self.spark, path)
        ]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _read(self, row: Row) -> SavedModel[M]:
        return SavedModel(row.model_id, row.saved_as, self.kind.from_row(row))


def tree_registry(
    spark: SparkSession, base_dir: str, feature_set: str = PRODUCTION_FEATURES
) -> ModelRegistry[TreeEnsemble]:
    """Return the registry backed by the `tree_models` table in `base_dir`."""
    return ModelRegistry(
        spark, table_path(base_dir, "tree_models"), TreeEnsemble, feature_set
    )


def linear_registry(
    spark: SparkSession, base_dir: str, feature_set: str = PRODUCTION_FEATURES
) -> ModelRegistry[LinearModel]:
    """Return the registry backed by the `linear_models` table in `base_dir`."""
    return ModelRegistry(
        spark, table_path(base_dir, "linear_models"), LinearModel, feature_set
    )


def sequence_registry(spark: SparkSession, base_dir: str) -> ModelRegistry[SlotWeights]:
    """Return the registry backed by the `sequence_models` table in `base_dir`."""
    return ModelRegistry(spark, table_path(base_dir, "sequence_models"), SlotWeights)
