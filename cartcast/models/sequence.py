"""Models that predict whether a sequence ends in a purchase, bundled with their fitted preprocessing stages."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.models.base import INPUTS
from cartcast.models.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from cartcast.models.logistic import SparseLogistic
from cartcast.models.registry import tree_registry
from cartcast.models.trees import TreeEnsemble
from cartcast.operators.encoding import Encoder, Indicators, sparse_vector
from cartcast.operators.scaling import Scaler
from cartcast.operators.sequences import (
    CATEGORY_INDICATORS,
    CATEGORY_MEASURES,
    PRODUCT_INDICATORS,
    PRODUCT_MEASURES,
)
from cartcast.operators.splits import ClassCounts, stratified_limit
from cartcast.operators.steps import TIMINGS, Vocabulary, with_scaled_steps
from cartcast.runtime import materialise
from cartcast.sources.files import read_json, write_json

# The positive class weight offsets class imbalance: about 3% of visits end in a purchase.
SEQUENCE_BOOSTING = BoostingSettings(n_trees=20, max_depth=5, positive_weight=97 / 3)

# Default cap on the labelled visits sampled to train a sequence model; all visits are still scored.
# Each visit adds at most two slots, so this also limits the coefficients that MLlib broadcasts to 32 MB.
MAX_FITTED_ROWS = 2_000_000


@dataclass(frozen=True)
class TreeInputs:
    """Assembles encoded examples into feature vectors for tree models.

    MLlib's trees store every feature of every row, so they cannot use all slots. An indicator set in fewer
    rows than the minimum leaf size can never be used in a split, so dropping it does not affect the model.
    """

    measures: Sequence[str]
    slots: Sequence[int]

    @classmethod
    def fit(
        cls, encoded_df: DataFrame, numeric_cols: Sequence[str], min_leaf_rows: int
    ) -> Self:
        """Select the indicators that are set in at least `min_leaf_rows` rows."""
        counts_df = (
            encoded_df.selectExpr("explode(slots) AS slot").groupBy("slot").count()
        )
        return cls(
            list(numeric_cols),
            sorted(
                row.slot
                for row in counts_df.filter(f"count >= {min_leaf_rows}").collect()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a stage written by `save`."""
        return cls(**read_json(spark, f"{path}/inputs.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature selection to a directory."""
        write_json(spark, asdict(self), f"{path}/inputs.json")

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            *(f"scaled_{name}" for name in self.measures),
            *(f"slot_{slot}" for slot in self.slots),
        ]

    def names_by_source(self, indicators: Indicators) -> dict[str, list[str]]:
        """Map each source column of the unencoded examples to the names of the features derived from it."""
        features_by_source = {name: [] for name in indicators.columns}
        for row in (
            indicators.table.filter(F.col("slot").isin(self.slots))
            .select("slot", "source")
            .collect()
        ):
            features_by_source[indicators.columns[row.source]].append(
                f"slot_{row.slot}"
            )
        return features_by_source | {name: [f"scaled_{name}"] for name in self.measures}

    def transform(self, encoded_df: DataFrame) -> DataFrame:
        """Add the sparse feature vector column `inputs`."""
        positions = f"transform(slots, slot -> int(array_position(from_json('{list(self.slots)}', 'array<int>'), slot)))"
        entries = f"zip_with({positions}, weights, (place, weight) -> struct(place AS place, weight AS weight))"
        selected_entries = f"filter({entries}, it -> it.place > 0)"
        vector = sparse_vector(
            len(self.names), "transform(usable, it -> it.place - 1)", "usable.weight"
        )
        return (
            encoded_df.withColumn("usable", F.expr(selected_entries))
            .withColumn(INPUTS, vector)
            .drop("usable")
        )


@dataclass(frozen=True)
class StepInputs:
    """Flattens short timed sequences into one column per step and field, or tokens only if there is no `scaler`.

    Steps are indexed backwards from the latest, so the step before the outcome is always in the same column.
    """

    vocabulary: Vocabulary
    scaler: Scaler | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a stage written by `save`."""
        scaler = Scaler.load(spark, f"{path}/scaler.json")
        return cls(Vocabulary.load(spark, path), scaler if scaler.scalings else None)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary, sequence length and scaler to a directory."""
        self.vocabulary.save(spark, path)
        (self.scaler or Scaler(())).save(spark, f"{path}/scaler.json")

    @property
    def columns(self) -> dict[str, str]:
        """The SQL expression for each feature, keyed by column name."""
        max_length = self.vocabulary.length
        feature_exprs = {"n_steps": "n_tokens"}
        for lag in range(1, max_length + 1):
            feature_exprs[f"token_{lag}"] = (
                f"coalesce(get(token_ids, n_tokens - {lag}), 0)"
            )
            step_expr = (
                f"get(scaled_steps, least(size(scaled_steps), {max_length}) - {lag})"
            )
            for name in TIMINGS if self.scaler else ():
                feature_exprs[f"{name}_{lag}"] = (
                    f"coalesce({step_expr}.{name}_scaled, 0D)"
                )
        return feature_exprs

    def transform(self, timed_df: DataFrame) -> DataFrame:
        """Add the feature columns."""
        padded_df = self.vocabulary.transform(
            with_scaled_steps(timed_df, self.scaler) if self.scaler else timed_df
        )
        return padded_df.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in self.columns.items()]
        )


type Stage = Encoder | TreeInputs | StepInputs

_STAGES = {stage.__name__: stage for stage in (Encoder, TreeInputs, StepInputs)}


@dataclass(frozen=True)
class SequenceModel:
    """A pipeline of fitted preprocessing `stages` followed by a `classifier`."""

    stages: tuple[Stage, ...]
    classifier: SparseLogistic | BoostedTrees | TreeEnsemble

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        manifest = read_json(spark, f"{path}/manifest.json")
        stages = tuple(
            _STAGES[name].load(spark, f"{path}/stage-{i}")
            for i, name in enumerate(manifest["stages"])
        )
        if manifest["classifier"] == "logistic":
            return cls(stages, SparseLogistic.load(spark, f"{path}/logistic"))
        return cls(stages, tree_registry(spark, path).load().model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the preprocessing stages and classifier to a new directory."""
        for i, stage in enumerate(self.stages):
            stage.save(spark, f"{path}/stage-{i}")
        match self.classifier:
            case SparseLogistic() as logistic:
                logistic.save(spark, f"{path}/logistic")
            case BoostedTrees() as boosted:
                tree_registry(spark, path).save(boosted.to_ensemble(spark))
            case TreeEnsemble() as ensemble:
                tree_registry(spark, path).save(ensemble)
        manifest = {
            "stages": [type(stage).__name__ for stage in self.stages],
            "classifier": (
                "logistic" if isinstance(self.classifier, SparseLogistic) else "trees"
            ),
        }
        write_json(spark, manifest, f"{path}/manifest.json")

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add the `margin` column to raw sequences. Handles unseen values and null numeric features."""
        transformed_df = df
        for stage in self.stages:
            transformed_df = stage.transform(transformed_df)
        return self.classifier.with_margin(transformed_df).select(*df.columns, "margin")


def fit_encoded_logistic(
    examples: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    max_rows: int | None = MAX_FITTED_ROWS,
) -> SequenceModel:
    """Fit an encoder and a class-balanced logistic regression on at most `max_rows` examples."""
    ClassCounts.of(examples).require_both()
    training_df = stratified_limit(examples, "sequence_id", max_rows)
    encoder = Encoder.fit(training_df, categorical_cols, numeric_cols)
    classifier = SparseLogistic.fit(
        encoder.transform(training_df), len(numeric_cols) + encoder.indicators.n_slots
    )
    return SequenceModel((encoder,), classifier)


def fit_category_logistic(
    examples: DataFrame, max_rows: int | None = MAX_FITTED_ROWS
) -> SequenceModel:
    """Fit a logistic regression on category sequences."""
    return fit_encoded_logistic(
        examples, CATEGORY_INDICATORS, CATEGORY_MEASURES, max_rows
    )


def fit_product_logistic(
    examples: DataFrame, max_rows: int = MAX_FITTED_ROWS
) -> SequenceModel:
    """Fit a logistic regression on product sequences."""
    return fit_encoded_logistic(
        examples, PRODUCT_INDICATORS, PRODUCT_MEASURES, max_rows
    )


def encode_category_examples(
    examples: DataFrame, max_rows: int | None = MAX_FITTED_ROWS
) -> tuple[Encoder, DataFrame]:
    """Fit an encoder on at most `max_rows` category sequences and return it with the encoded, checkpointed sample."""
    training_df = stratified_limit(examples, "sequence_id", max_rows)
    encoder = Encoder.fit(training_df, CATEGORY_INDICATORS, CATEGORY_MEASURES)
    raw_cols = (*CATEGORY_INDICATORS, *CATEGORY_MEASURES)
    return encoder, materialise(encoder.transform(training_df).drop(*raw_cols))


def fit_encoded_trees(
    encoder: Encoder, encoded_df: DataFrame, settings: BoostingSettings
) -> SequenceModel:
    """Fit boosted trees on examples already encoded by `encoder` and optionally resampled."""
    tree_inputs = TreeInputs.fit(
        encoded_df, encoder.measure_names, settings.min_leaf_rows
    )
    classifier = fit_boosted_trees(
        tree_inputs.transform(encoded_df), "sequence_id", tree_inputs.names, settings
    )
    return SequenceModel((encoder, tree_inputs), classifier)


def fit_category_trees(
    examples: DataFrame,
    settings: BoostingSettings = SEQUENCE_BOOSTING,
    max_rows: int | None = MAX_FITTED_ROWS,
) -> SequenceModel:
    """Encode at most `max_rows` category sequences and fit boosted trees on them."""
    ClassCounts.of(examples).require_both()
    return fit_encoded_trees(*encode_category_examples(examples, max_rows), settings)


CATEGORY_CLASSIFIERS = {"logistic": fit_category_logistic, "trees": fit_category_trees}


def fit_step_trees(
    timed_df: DataFrame,
    step_inputs: StepInputs,
    id_col: str,
    settings: BoostingSettings,
) -> SequenceModel:
    """Fit boosted trees on positional features that preserve the step order of short sequences."""
    return SequenceModel(
        (step_inputs,),
        fit_boosted_trees(
            step_inputs.transform(timed_df), id_col, list(step_inputs.columns), settings
        ),
    )
