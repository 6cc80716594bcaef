"""Feature importance and attribution jobs.

User models are loaded from `models_dir`, which defaults to the data directory; `feature_set` selects the
models trained on the 'base', 'counts' or 'full' features. Sequence models are loaded from the `model_dir`
written by a training job if one is given, and otherwise fitted on the training sequences.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartcast.models import explain
from cartcast.models.registry import PRODUCTION_FEATURES, linear_registry, tree_registry
from cartcast.models.sequence import (
    SequenceModel,
    fit_category_logistic,
    fit_category_trees,
)
from cartcast.models.serving import compute_current_features
from cartcast.operators.features import BASE_FEATURES, count_features
from cartcast.operators.per_user import per_user
from cartcast.operators.sequences import CATEGORY_INDICATORS, CATEGORY_MEASURES
from cartcast.plans.common import (
    FEATURE_SETS,
    TEST_FILTER,
    TRAINING_FILTER,
    return_empty_on_single_class,
    resolve_output_dir,
    split_sequences,
    split_users,
)
from cartcast.settings import TWO_DAY_WINDOWS, Windows
from cartcast.sources.files import report_table
from cartcast.sources.tables import read_event_log

_SEQUENCE_ATTRIBUTIONS_SCHEMA = (
    "sequence_id bigint, feature string, attribution double, base_value double"
)


def tree_split_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    feature_set: str = PRODUCTION_FEATURES,
) -> DataFrame:
    """Rank features by split count for each saved tree model."""
    models_df = tree_registry(spark, models_dir or data_dir, feature_set).table()
    return explain.split_counts(models_df, FEATURE_SETS[feature_set].features)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = TWO_DAY_WINDOWS,
    models_dir: str | None = None,
    feature_set: str = PRODUCTION_FEATURES,
    version: str | None = None,
) -> DataFrame:
    """Compute the drop in the saved linear model's test ROC-AUC when each feature is permuted."""
    model = (
        linear_registry(spark, models_dir or data_dir, feature_set).load(version).model
    )
    test_df = split_users(spark, data_dir, windows, feature_set).filter(TEST_FILTER)
    importance_df = explain.permutation_drops(model, test_df, "user_id", model.features)
    return importance_df.withColumnRenamed("base_score", "base_auc")


def linear_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    feature_set: str = PRODUCTION_FEATURES,
    version: str | None = None,
) -> DataFrame:
    """Compute per-user feature attributions for the saved linear model."""
    model = (
        linear_registry(spark, models_dir or data_dir, feature_set).load(version).model
    )
    events_df = read_event_log(spark, data_dir)
    features_df = (
        per_user(events_df, count_features)
        if feature_set == "counts"
        else compute_current_features(events_df)
    )
    return explain.linear_attributions(model, features_df, "user_id")


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute exact per-user Shapley values for the saved tree model and report their means."""
    model = tree_registry(spark, models_dir or data_dir).load(version).model
    features_df = compute_current_features(read_event_log(spark, data_dir))
    attributions_df = explain.tree_attributions(
        model, features_df, "user_id", {name: [name] for name in BASE_FEATURES}
    )
    return _report_mean_attributions(
        attributions_df, resolve_output_dir(spark, "tree_attributions", output_dir)
    )


@return_empty_on_single_class(
    "feature string, base_auc double, drops array<double>, mean_drop double, std_drop double"
)
def sequence_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    repeats: int = 5,
) -> DataFrame:
    """Compute the drop in the category sequence model's test ROC-AUC when each feature is permuted."""
    model, test_df = _load_or_fit_sequence_model(
        spark, data_dir, model_dir, fit_category_logistic
    )
    feature_cols = CATEGORY_INDICATORS + CATEGORY_MEASURES
    importance_df = explain.permutation_drops(
        model, test_df, "sequence_id", feature_cols, repeats=repeats
    )
    return importance_df.withColumnRenamed("base_score", "base_auc")


@return_empty_on_single_class(_SEQUENCE_ATTRIBUTIONS_SCHEMA)
def sequence_linear_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the logistic model's feature attributions for each category sequence in the test set."""
    model, test_df = _load_or_fit_sequence_model(
        spark, data_dir, model_dir, fit_category_logistic
    )
    attributions_df = explain.encoded_linear_attributions(model, test_df, "sequence_id")
    return _report_mean_attributions(
        attributions_df,
        resolve_output_dir(spark, "sequence_linear_attributions", output_dir),
    )


@return_empty_on_single_class(_SEQUENCE_ATTRIBUTIONS_SCHEMA)
def sequence_tree_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute boosted-tree Shapley values for each category sequence in the test set, summed per input feature."""
    model, test_df = _load_or_fit_sequence_model(
        spark, data_dir, model_dir, fit_category_trees
    )
    attributions_df = explain.encoded_tree_attributions(model, test_df, "sequence_id")
    return _report_mean_attributions(
        attributions_df,
        resolve_output_dir(spark, "sequence_tree_attributions", output_dir),
    )


def _load_or_fit_sequence_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    fit: Callable[[DataFrame], SequenceModel],
) -> tuple[SequenceModel, DataFrame]:
    sequences_df = split_sequences(spark, data_dir)
    model = (
        fit(sequences_df.filter(TRAINING_FILTER))
        if model_dir is None
        else SequenceModel.load(spark, model_dir)
    )
    return model, sequences_df.filter(TEST_FILTER)


def _report_mean_attributions(attributions_df: DataFrame, output_dir: str) -> DataFrame:
    report_table(
        explain.mean_attributions(attributions_df), output_dir, "mean_attributions"
    )
    return attributions_df
