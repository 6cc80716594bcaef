"""Exact evaluation metrics for binary classifiers.

Metrics are computed from `score` and `label` columns, separately for each `by` group, so multiple
models, folds or repeats are evaluated in one pass. Scores are never binned or sampled, and a row is
predicted positive when its score is at or above the threshold.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import literals, named_columns
from cartcast.functions.numbers import ratio_or_zero
from cartcast.operators.ranking import running_totals
from cartcast.settings import DECISION_THRESHOLD

CONFUSION_RATES = ("precision", "recall", "f1", "accuracy")

# Avoids division by zero in F1 when precision and recall are both 0.
_F1_SMOOTHING = 1e-8

# Scores are clipped this far from 0 and 1 to keep losses finite.
_SCORE_CLIP = 1e-7

_CURVE_AREAS = {
    "n_rows": "coalesce(sum(positives + negatives), 0)",
    "n_positive": "coalesce(sum(positives), 0)",
    "prevalence": "try_divide(sum(positives), sum(positives + negatives))",
    "roc_auc": "try_divide(sum(positives * (fp_total - fp + negatives / 2)), double(sum(positives)) * sum(negatives))",
    "average_precision": "try_divide(sum(positives * precision), sum(positives))",
    "pr_auc_trapezoid": "try_divide(sum(positives * (precision + previous_precision) / 2), sum(positives))",
}


def operating_points(
    scores: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute cumulative counts, precision and recall using each distinct score as a `threshold`.

    `weight` is a SQL expression for the number of examples each row represents.
    """
    score_counts = scores.groupBy(*by, *named_columns(threshold="score")).agg(
        *named_columns(
            positives=f"sum(if(label = 1, {weight}, 0))",
            negatives=f"sum(if(label = 0, {weight}, 0))",
        )
    )
    sum_exprs = {"tp": "positives", "fp": "negatives", "point_no": "1"}
    return running_totals(
        score_counts, [F.desc("threshold")], sum_exprs, by
    ).selectExpr(
        "*",
        "tp + fp AS n_predicted",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp_total) AS recall",
        "coalesce(try_divide(tp - positives, tp + fp - positives - negatives), 1D) AS previous_precision",
    )


def curve_areas(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC-AUC, average precision and trapezoidal PR-AUC from `operating_points` output.

    Ties count half towards ROC-AUC. A metric is null if a class it requires is absent.
    """
    return points.groupBy(*by).agg(*named_columns(_CURVE_AREAS))


def ranking_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `curve_areas` directly from scores."""
    return curve_areas(operating_points(scores, by), by)


def precision_recall_curve(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the precision-recall curve from `operating_points` output, adding point 0 at recall 0 and precision 1."""
    point = "struct(point_no, threshold, tp, fp, precision, recall)"
    start_point = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp, 1D AS precision, 0D AS recall)"
    return points.filter("tp_total > 0").selectExpr(
        *by, f"inline(if(point_no = 1, array({start_point}, {point}), array({point})))"
    )


def best_f1_point(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the operating point with the highest F1, breaking ties by lowest threshold."""
    points_with_f1 = points.selectExpr(
        "*", f"2 * precision * recall / (precision + recall + {_F1_SMOOTHING}) AS f1"
    )
    return _min_cost_point(
        points_with_f1,
        by,
        "-f1",
        ["threshold", "precision", "recall", "f1", "n_predicted"],
    )


def point_at_recall(
    points: DataFrame, by: Sequence[str] = (), target_recall: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return the operating point closest to `target_recall`, breaking ties by lowest threshold."""
    distance = (
        f"abs(tp * {target_recall.denominator} - tp_total * {target_recall.numerator})"
    )
    return _min_cost_point(
        points, by, distance, ["threshold", "recall", "precision", "n_predicted"]
    )


def tuned_threshold(scores: DataFrame) -> float:
    """Return the threshold that maximises F1, or the default threshold if there are no positives."""
    best_point = best_f1_point(operating_points(scores)).first()
    return DECISION_THRESHOLD if best_point is None else best_point.threshold


def _min_cost_point(
    points: DataFrame, by: Sequence[str], cost: str, columns: Sequence[str]
) -> DataFrame:
    return (
        points.filter("tp_total > 0")
        .groupBy(*by)
        .agg(
            *named_columns(
                point=f"min_by(struct({', '.join(columns)}), struct({cost}, threshold))"
            )
        )
        .filter("point IS NOT NULL")
        .select(*by, "point.*")
    )


def confusion_metrics(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float | str = DECISION_THRESHOLD,
    weight: str = "1",
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and accuracy. Undefined metrics are 0.

    `threshold` is a number or a column name. Each input row represents `weight` examples.
    """
    predicted_positive = f"score >= {threshold if isinstance(threshold, str) else literals.double(threshold)}"
    conditions = {
        "tn": f"label = 0 AND NOT {predicted_positive}",
        "fp": f"label = 0 AND {predicted_positive}",
        "fn": f"label = 1 AND NOT {predicted_positive}",
        "tp": f"label = 1 AND {predicted_positive}",
    }
    counts = {
        name: f"coalesce(sum(if({condition}, {weight}, 0)), 0)"
        for name, condition in conditions.items()
    }
    matrix = scores.groupBy(*by).agg(*named_columns(counts))
    accuracy = ratio_or_zero("tp + tn", "tn + fp + fn + tp")
    return matrix.select(
        "*", *named_columns(_class_rates("tp", "fp", "fn"), accuracy=accuracy)
    )


def _class_rates(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def classification_report(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float | str = DECISION_THRESHOLD,
) -> DataFrame:
    """Return precision, recall, F1 and support for each class, plus macro and weighted average rows."""
    negative = _class_rates("tn", "fn", "fp")
    positive = _class_rates("tp", "fp", "fn")
    total = "tn + fp + fn + tp"
    macro = {rate: f"({negative[rate]} + {positive[rate]}) / 2" for rate in positive}
    weighted = {
        rate: ratio_or_zero(
            f"(tn + fp) * {negative[rate]} + (tp + fn) * {positive[rate]}", total
        )
        for rate in positive
    }
    report_rows = [
        ("0", negative, "tn + fp"),
        ("1", positive, "tp + fn"),
        ("macro", macro, total),
        ("weighted", weighted, total),
    ]
    stack_args = ", ".join(
        f"'{name}', {', '.join(rates.values())}, {support}"
        for name, rates, support in report_rows
    )
    return confusion_metrics(scores, by, threshold).selectExpr(
        *by,
        f"stack({len(report_rows)}, {stack_args}) AS (line, precision, recall, f1, support)",
        "accuracy",
    )


def calibration_curve(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and positive rate in `n_bins` equal-width, right-closed bins, omitting empty bins."""
    edges = ", ".join(literals.double(i / n_bins) for i in range(1, n_bins))
    return scores.groupBy(
        *by, *named_columns(bin=f"size(filter(array({edges}), edge -> edge < score))")
    ).agg(
        *named_columns(
            n_rows="count(*)", mean_score="avg(score)", positive_rate="avg(label)"
        )
    )


def losses(
    scores: DataFrame, by: Sequence[str] = (), gamma: float = 2.0, alpha: float = 0.75
) -> DataFrame:
    """Compute mean log loss and mean focal loss (Lin et al., 2017). Focal loss weights positives by `alpha`."""
    clipped = f"least(greatest(score, {_SCORE_CLIP}), 1 - {_SCORE_CLIP})"
    weight = f"if(label = 1, {literals.double(alpha)}, {literals.double(1 - alpha)})"
    aggregates = named_columns(
        n_rows="count(*)",
        log_loss="avg(-ln(p))",
        focal_loss=f"avg(-{weight} * pow(1 - p, {literals.double(gamma)}) * ln(p))",
    )
    return (
        scores.selectExpr(*by, "label", f"if(label = 1, {clipped}, 1 - {clipped}) AS p")
        .groupBy(*by)
        .agg(*aggregates)
    )


def compare_models(scores: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Return a comparison table with one row per key metric and one column per `model_name` in `model_names`."""
    by = ["model_name"]
    model_scores = scores.filter(F.col("model_name").isin(list(model_names)))
    points = operating_points(model_scores, by)
    default_metrics = confusion_metrics(model_scores, by).selectExpr(
        *by, "recall AS recall_at_half"
    )
    tuned_metrics = best_f1_point(points, by).selectExpr(
        *by, "threshold AS best_threshold", "recall AS recall_at_best"
    )

    def build_metric_row(metric: str) -> str:
        fields = (
            f"{name}, max(if(model_name = {name}, {metric}, NULL))"
            for name in map(literals.text, model_names)
        )
        return f"named_struct('metric', '{metric}', {', '.join(fields)})"

    metrics = (
        "roc_auc",
        "average_precision",
        "recall_at_half",
        "best_threshold",
        "recall_at_best",
    )
    return (
        curve_areas(points, by)
        .join(default_metrics, by)
        .join(tuned_metrics, by, "left")
        .selectExpr(f"array({', '.join(map(build_metric_row, metrics))}) AS metrics")
        .selectExpr("inline(metrics)")
    )
