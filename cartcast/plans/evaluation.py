"""Model evaluation jobs, most of which compute metrics from scores on holdout users."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions import literals
from cartcast.models.base import RANKING_SCORE, predict
from cartcast.models.calibration import fit_sigmoids
from cartcast.models.registry import (
    PRODUCTION_FEATURES,
    ModelNotFoundError,
    linear_registry,
    tree_registry,
)
from cartcast.operators import metrics
from cartcast.operators.labels import cutoff_array_sql, rolling_training_sets
from cartcast.operators.profiling import histogram
from cartcast.operators.quantiles import describe
from cartcast.plans.common import TEST_FILTER, resolve_output_dir, split_users
from cartcast.runtime import materialise, union_all
from cartcast.settings import DECISION_THRESHOLD, TWO_DAY_WINDOWS, Windows
from cartcast.sources.files import report_table, write_table
from cartcast.sources.tables import read_holdout_scores, read_event_log

BACKTEST_CUTS = tuple(datetime(2019, 10, day) for day in range(2, 9))

_MODEL_KEYS = ["model_name"]


def _operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.operating_points(read_holdout_scores(spark, data_dir), _MODEL_KEYS)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Windows = TWO_DAY_WINDOWS,
    models_dir: str | None = None,
    feature_set: str = PRODUCTION_FEATURES,
) -> DataFrame:
    """Evaluate every saved tree and linear model on the current log's holdout users to detect model drift.

    Models are loaded from `models_dir`, which defaults to `data_dir`. `feature_set` is 'base', 'counts' or 'full'.
    """
    registry_dir = models_dir or data_dir
    all_registries = {
        "tree": tree_registry(spark, registry_dir, feature_set),
        "linear": linear_registry(spark, registry_dir, feature_set),
    }
    registries = {
        kind: registry
        for kind, registry in all_registries.items()
        if not registry.is_empty()
    }
    if not registries:
        raise ModelNotFoundError(
            f"{registry_dir} holds no model for the {feature_set} features"
        )
    holdout_users = materialise(
        split_users(spark, data_dir, windows, feature_set).filter(TEST_FILTER)
    )
    scores = union_all(
        saved_model.model.with_margin(holdout_users).selectExpr(
            f"{literals.text(kind)} AS kind",
            f"{saved_model.model_id}L AS model_id",
            "label",
            f"{RANKING_SCORE} AS score",
        )
        for kind, registry in registries.items()
        for saved_model in registry.load_all()
    )
    versions = union_all(
        registry.table().selectExpr(
            f"{literals.text(kind)} AS kind", "model_id", "saved_as"
        )
        for kind, registry in registries.items()
    )
    group_keys = ["kind", "model_id"]
    return versions.join(
        metrics.ranking_metrics(scores, group_keys), group_keys, "left"
    ).selectExpr(
        *versions.columns,
        "coalesce(n_rows, 0) AS n_users",
        "coalesce(n_positive, 0) AS n_positive",
        "roc_auc",
        "average_precision",
    )


def backtest_daily_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = BACKTEST_CUTS,
    window_days: float = 2,
    models_dir: str | None = None,
    version: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest daily scoring by evaluating the saved model's predictions at each cutoff against later purchases.

    Features use each user's full history before the cutoff and nothing after it. All cutoffs share one shuffle
    of the event log. The probability and label for each user and cutoff are written to `predictions`.
    """
    saved_model = tree_registry(spark, models_dir or data_dir).load(version)
    cutoffs_expr = cutoff_array_sql(cuts)
    examples = rolling_training_sets(
        read_event_log(spark, data_dir), cuts, timedelta(days=window_days)
    )
    predictions = predict(saved_model.model, examples).select(
        "cut_time", "user_id", "label", "margin", "probability", "prediction"
    )
    predictions = write_table(
        predictions,
        f"{resolve_output_dir(spark, 'backtest_daily_scoring', output_dir)}/predictions",
    )
    group_keys = ["cut_time"]
    ranking_df = metrics.ranking_metrics(
        predictions.selectExpr(*group_keys, "label", f"{RANKING_SCORE} AS score"),
        group_keys,
    )
    confusion_df = metrics.confusion_metrics(
        predictions.selectExpr(*group_keys, "label", "probability AS score"), group_keys
    )
    return (
        spark.sql(f"SELECT explode({cutoffs_expr}) AS cut_time")
        .join(ranking_df.join(confusion_df, group_keys), group_keys, "left")
        .selectExpr(
            "cut_time",
            f"{saved_model.model_id}L AS model_id",
            "coalesce(n_rows, 0) AS n_users",
            "coalesce(n_positive, 0) AS n_positive",
            "coalesce(tp + fp, 0) AS n_predicted",
            "coalesce(precision, 0D) AS precision",
            "coalesce(recall, 0D) AS recall",
            "roc_auc",
            "average_precision",
        )
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC, average precision and PR-AUC."""
    return metrics.curve_areas(_operating_points(spark, data_dir), _MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve, with one point per distinct score."""
    return metrics.precision_recall_curve(
        _operating_points(spark, data_dir), _MODEL_KEYS
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises F1 for each model."""
    return metrics.best_f1_point(_operating_points(spark, data_dir), _MODEL_KEYS)


def threshold_at_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's threshold with recall closest to 0.5, and the precision at that threshold."""
    return metrics.point_at_recall(_operating_points(spark, data_dir), _MODEL_KEYS)


def confusion_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall, F1 and accuracy."""
    return metrics.confusion_metrics(
        read_holdout_scores(spark, data_dir), _MODEL_KEYS, threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Report each model's precision, recall and F1 per class (buyers and non-buyers) and averaged."""
    return metrics.classification_report(
        read_holdout_scores(spark, data_dir), _MODEL_KEYS, threshold
    )


def score_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and focal loss."""
    return metrics.losses(read_holdout_scores(spark, data_dir), _MODEL_KEYS)


def compare_models(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = ("baseline", "tuned")
) -> DataFrame:
    """Compare key metrics across `models`, by default the baseline and tuned models."""
    return metrics.compare_models(read_holdout_scores(spark, data_dir), models)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed purchase rates."""
    return metrics.calibration_curve(read_holdout_scores(spark, data_dir), _MODEL_KEYS)


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that calibrates scores to purchase probabilities for each model with non-constant scores."""
    return (
        fit_sigmoids(read_holdout_scores(spark, data_dir), "model_name")
        .filter("n_scores > 1")
        .drop("n_scores")
    )


def score_distribution(
    spark: SparkSession, data_dir: str, *, bins: int = 50, output_dir: str | None = None
) -> DataFrame:
    """Return a score histogram per model and class, and write descriptive statistics to the `summary` report."""
    scores = read_holdout_scores(spark, data_dir)
    group_keys = [*_MODEL_KEYS, "label"]
    report_table(
        describe(scores, "score", group_keys),
        resolve_output_dir(spark, "score_distribution", output_dir),
        "summary",
    )
    return (
        histogram(scores, "score", bins, group_keys)
        .filter("n_rows > 0")
        .drop("bin_end")
    )
