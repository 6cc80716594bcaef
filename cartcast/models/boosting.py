"""Distributed training of gradient-boosted trees with MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.functions.numbers import finite_or_null
from cartcast.models.base import INPUTS, repartition_for_training
from cartcast.models.trees import Node, TreeEnsemble
from cartcast.operators.metrics import curve_areas, operating_points
from cartcast.operators.splits import ClassCounts
from cartcast.runtime import ResourceBudget, materialise, new_scratch_path
from cartcast.settings import SEED

UNLIMITED = -1

FIT_CACHE_SETTING = "spark.cartcast.fitCacheBytesPerCore"
DEFAULT_FIT_CACHE_BYTES = 2**30

# MLlib rejects nulls. A sentinel below any real value lets a tree isolate missing values and sends them left.
_MISSING_SENTINEL = -1e30

_SPLIT_CANDIDATES = 64

# The maximum tree depth that MLlib supports.
_MAX_TREE_DEPTH = 30

_LENGTHS_AT_ONCE = 100

# Spark counts each four-byte value twice: in the binned rows, and in the current tree's training rows.
_CACHED_BYTES_PER_VALUE = 8

_fit_cache = ResourceBudget()


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. If `positive_weight` is None, the negative-to-positive class ratio is used."""

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = UNLIMITED
    max_leaves: int = 32
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    positive_weight: float | None = None
    seed: int = SEED

    @property
    def depth(self) -> int:
        """The effective maximum tree depth, with `UNLIMITED` resolved to MLlib's limit."""
        return _MAX_TREE_DEPTH if self.max_depth == UNLIMITED else self.max_depth

    @property
    def min_leaf_share(self) -> float:
        """The minimum weight fraction per leaf.

        MLlib has no leaf count limit, so this enforces `max_leaves` when the depth alone would allow more.
        """
        return 0.0 if 2**self.depth <= self.max_leaves else 1 / (self.max_leaves + 0.5)

    @property
    def growth(self) -> Self:
        """The settings that determine tree structure. If these match, models differ only in tree count."""
        return replace(self, n_trees=0, max_leaves=min(self.max_leaves, 2**self.depth))


PRODUCTION = BoostingSettings(
    n_trees=200, learning_rate=0.04, max_depth=5, max_leaves=40, positive_weight=40
)
BASELINE = BoostingSettings(n_trees=500)
EARLY_STOPPING = BoostingSettings(
    n_trees=500, learning_rate=0.04, max_depth=5, row_fraction=0.8, feature_fraction=0.8
)
EARLY_STOPPING_ROUNDS = 50


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted MLlib model and its ordered feature columns."""

    fitted: GBTClassificationModel
    features: tuple[str, ...]

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add `margin`. MLlib's raw score is half the log-odds."""
        scored_df = self.fitted.transform(
            df.withColumn(INPUTS, _assemble_vector(df, self.features))
        )
        return scored_df.withColumn(
            "margin", 2 * vector_to_array(F.col("raw"))[1]
        ).drop(INPUTS, "raw")

    def to_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Convert the model to a node table for saving to a registry or explaining predictions."""
        model_path = new_scratch_path(spark, "boosted-trees")
        self.fitted.write().save(model_path)
        weights = self.fitted.treeWeights
        nodes = []
        for tree_id, node in (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData")
            .collect()
        ):
            if node.leftChild < 0:
                node_fields = (
                    None,
                    None,
                    None,
                    None,
                    None,
                    2 * weights[tree_id] * node.prediction,
                )
            else:
                feature, (threshold,) = (
                    self.features[node.split.featureIndex],
                    node.split.leftCategoriesOrThreshold,
                )
                node_fields = (
                    feature,
                    threshold,
                    True,
                    node.leftChild,
                    node.rightChild,
                    None,
                )
            nodes.append(Node(tree_id, node.id, *node_fields, node.rawCount))
        return TreeEnsemble(0.0, tuple(sorted(nodes)), self.features)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled examples, partitioned and checkpointed once for reuse across fits."""

    rows: DataFrame
    features: tuple[str, ...]
    counts: ClassCounts

    @classmethod
    def of(cls, examples: DataFrame, id_col: str, features: Sequence[str]) -> Self:
        """Build a training set. Features may be null, but both classes must be present."""
        counts = ClassCounts.of(examples).require_both()
        train_df = repartition_for_training(
            examples,
            counts.total,
            [id_col],
            _assemble_vector(examples, features),
            width=len(features),
        )
        return cls(train_df, tuple(features), counts)

    def fit(self, settings: BoostingSettings) -> BoostedTrees:
        """Fit gradient-boosted trees with the given settings.

        MLlib reads its cached rows once per tree level. Fits that would evict each other's cached rows
        to disk therefore run sequentially, while smaller ones run concurrently.
        """
        positive_weight = literals.double(
            settings.positive_weight or self.counts.negatives / self.counts.positives
        )
        estimator = GBTClassifier(
            featuresCol=INPUTS,
            weightCol="weight",
            predictionCol="",
            maxIter=settings.n_trees,
            stepSize=settings.learning_rate,
            maxDepth=settings.depth,
            maxBins=_SPLIT_CANDIDATES,
            minInstancesPerNode=settings.min_leaf_rows,
            minWeightFractionPerNode=settings.min_leaf_share,
            subsamplingRate=settings.row_fraction,
            featureSubsetStrategy=(
                "all"
                if settings.feature_fraction == 1
                else str(settings.feature_fraction)
            ),
            seed=settings.seed,
        )
        estimator.setRawPredictionCol("raw").setProbabilityCol("")
        weighted_df = self.rows.selectExpr(
            "*", f"if(label = 1, {positive_weight}, 1D) AS weight"
        )
        n_bytes = self.counts.total * len(self.features) * _CACHED_BYTES_PER_VALUE
        with _fit_cache.holding(n_bytes, _fit_cache_bytes(self.rows.sparkSession)):
            return BoostedTrees(estimator.fit(weighted_df), self.features)


def fit_boosted_trees(
    examples: DataFrame,
    id_col: str,
    features: Sequence[str],
    settings: BoostingSettings,
) -> BoostedTrees:
    """Fit boosted trees on labelled examples. Features may be null, but both classes must be present."""
    return TrainingSet.of(examples, id_col, features).fit(settings)


def build_validation_set(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Checkpoint the distinct validation examples and their counts for `evaluate_staged_metric`."""
    return materialise(
        examples.groupBy(
            "label", _assemble_vector(examples, features).alias(INPUTS)
        ).count()
    )


def evaluate_staged_metric(
    model: TreeEnsemble, validation_set: DataFrame, lengths: Sequence[int], metric: str
) -> list[float]:
    """Evaluate a ranking metric at each of the ascending tree counts in `lengths`, in a single pass."""
    staged_margins = model.first_trees(lengths[-1]).with_staged_margins(
        validation_set, lengths
    )
    scores = staged_margins.selectExpr(
        "label", "count AS copies", "posexplode_outer(margins) AS (length_no, score)"
    )
    metrics_df = curve_areas(
        operating_points(scores, ["length_no"], weight="copies"), ["length_no"]
    )
    return [
        value for _, value in sorted(metrics_df.select("length_no", metric).collect())
    ]


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The validation ROC-AUC per iteration until early stopping, and the model truncated to the best iteration."""

    history: tuple[float, ...]
    n_trees: int
    model: TreeEnsemble


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    id_col: str,
    features: Sequence[str],
    settings: BoostingSettings = EARLY_STOPPING,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> EarlyStoppingResult:
    """Fit with early stopping after `patience` consecutive iterations without improving validation ROC-AUC.

    MLlib supports neither patience nor warm starts, so all trees are trained in a single fit. They are then
    evaluated in batches until the stopping criterion is met, and trees after the best iteration are dropped.
    """
    ClassCounts.of(validation_df).require_both()
    ensemble = fit_boosted_trees(train_df, id_col, features, settings).to_ensemble(
        train_df.sparkSession
    )
    validation_set = build_validation_set(validation_df, features)
    history = []
    for tree_counts in batched(range(1, settings.n_trees + 1), _LENGTHS_AT_ONCE):
        history += evaluate_staged_metric(
            ensemble, validation_set, tree_counts, "roc_auc"
        )
        if best_iteration(history, patience) + patience <= len(history):
            break
    best_n_trees = best_iteration(history, patience)
    return EarlyStoppingResult(
        tuple(history[: best_n_trees + patience]),
        best_n_trees,
        ensemble.first_trees(best_n_trees),
    )


def best_iteration(history: Sequence[float], patience: int) -> int:
    """Return the earliest best iteration (1-based), stopping after `patience` iterations without improvement."""
    best_index = 0
    for index, score in enumerate(history):
        if index - best_index > patience:
            break
        if score > history[best_index]:
            best_index = index
    return best_index + 1


def _fit_cache_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * int(
        spark.conf.get(FIT_CACHE_SETTING, str(DEFAULT_FIT_CACHE_BYTES))
    )


def _assemble_vector(df: DataFrame, features: Sequence[str]) -> Column:
    if INPUTS in df.columns:
        return F.col(INPUTS)
    values = ", ".join(
        f"coalesce({finite_or_null(f'`{name}`')}, {literals.double(_MISSING_SENTINEL)})"
        for name in features
    )
    return array_to_vector(F.expr(f"array({values})"))
