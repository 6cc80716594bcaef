"""DuckDB reference queries for `plans.evaluation`."""

from cartcast.plans.preparation_sql import SPLIT_USERS
from cartcast.plans.scoring_sql import linear_margins_sql, tree_margins_sql

VALID_SCORES = "FROM holdout_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1"


def _operating_points_sql(scores_query: str, group_keys: str) -> str:
    return f"""
    SELECT *, tp / (tp + fp) AS precision, tp / nullif(p, 0) AS recall, tp + fp AS n_predicted
    FROM (SELECT {group_keys}, score AS threshold, row_number() OVER down AS point_no,
                 (sum(sum(label)) OVER down)::BIGINT AS tp, (sum(sum(1 - label)) OVER down)::BIGINT AS fp,
                 (sum(sum(label)) OVER (PARTITION BY {group_keys}))::BIGINT AS p
          FROM ({scores_query}) GROUP BY {group_keys}, score WINDOW down AS (PARTITION BY {group_keys} ORDER BY score DESC))
    """


def _curve_areas_sql(scores_query: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, max(n_predicted) AS n_rows, max(tp) AS n_positive, n_positive / n_rows AS prevalence,
           sum((fp - last_fp) * (tp + last_tp) / 2) / nullif(max(tp) * max(fp), 0) AS roc_auc,
           sum((recall - last_recall) * precision) AS average_precision,
           sum((recall - last_recall) * (precision + last_precision) / 2) AS pr_auc_trapezoid
    FROM (SELECT *, lag(tp, 1, 0) OVER down AS last_tp, lag(fp, 1, 0) OVER down AS last_fp,
                 lag(recall, 1, 0) OVER down AS last_recall, lag(precision, 1, 1) OVER down AS last_precision
          FROM ({_operating_points_sql(scores_query, group_keys)}) WINDOW down AS (PARTITION BY {group_keys} ORDER BY point_no))
    GROUP BY {group_keys}
    """


_OPERATING_POINTS = f"({_operating_points_sql(VALID_SCORES, 'model_name')}) WHERE p > 0"

RANKING_METRICS = _curve_areas_sql(VALID_SCORES, "model_name")

SAVED_MODEL_METRICS = f"""
WITH held_out AS MATERIALIZED (FROM ({SPLIT_USERS}) WHERE split = 'test'),
margins AS (SELECT 'tree' AS kind, * FROM ({tree_margins_sql("tree_models", "FROM held_out")})
            UNION ALL SELECT 'linear', * FROM ({linear_margins_sql("linear_models", "FROM held_out")})),
scores AS (SELECT kind, model_id, label, round(margin, 9) AS score FROM margins JOIN held_out USING (user_id)),
versions AS (SELECT 'tree' AS kind, model_id, saved_as FROM tree_models
             UNION ALL SELECT 'linear', model_id, saved_as FROM linear_models)
SELECT versions.*, coalesce(n_rows, 0) AS n_users, coalesce(n_positive, 0) AS n_positive, roc_auc, average_precision
FROM versions LEFT JOIN ({_curve_areas_sql("FROM scores", "kind, model_id")}) USING (kind, model_id)
"""

PR_CURVE = f"""
SELECT model_name, point_no, threshold, tp, fp, precision, recall FROM {_OPERATING_POINTS}
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0, 1, 0 FROM {_OPERATING_POINTS}
"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-8) AS f1, n_predicted
FROM {_OPERATING_POINTS} QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
"""

THRESHOLD_AT_RECALL = f"""
SELECT model_name, threshold, recall, precision, n_predicted
FROM {_OPERATING_POINTS} QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY abs(2 * tp - p), threshold) = 1
"""

CONFUSION_METRICS = f"""
SELECT model_name,
       count(*) FILTER (label = 0 AND score < 0.5) AS tn, count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (label = 1 AND score < 0.5) AS fn, count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, (tp + tn) / count(*) AS accuracy
FROM ({VALID_SCORES}) GROUP BY model_name
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class::VARCHAR AS line,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support, avg((label = predicted)::INT) AS accuracy
    FROM (SELECT *, (score >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM ({VALID_SCORES}))
    GROUP BY model_name, class)
FROM classes
UNION ALL SELECT model_name, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
          FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', weighted_avg(precision, support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
          FROM classes GROUP BY model_name
"""

SCORE_LOSSES = f"""
SELECT model_name, count(*) AS n_rows, -avg(ln(p)) AS log_loss,
       -avg((0.25 + label / 2) * (1 - p) * (1 - p) * ln(p)) AS focal_loss
FROM (SELECT *, abs(1 - label - least(greatest(score, 1e-7), 1 - 1e-7)) AS p FROM ({VALID_SCORES}))
GROUP BY model_name
"""

MODEL_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{metric}' AS metric, max({column}) FILTER (model_name = 'baseline') AS baseline,
           max({column}) FILTER (model_name = 'tuned') AS tuned
    FROM ({query})
    """
    for metric, column, query in [
        ("roc_auc", "roc_auc", RANKING_METRICS),
        ("average_precision", "average_precision", RANKING_METRICS),
        ("recall_at_half", "recall", CONFUSION_METRICS),
        ("best_threshold", "threshold", BEST_F1_THRESHOLD),
        ("recall_at_best", "recall", BEST_F1_THRESHOLD),
    ]
)

CALIBRATION_CURVE = f"""
SELECT model_name, len([edge FOR edge IN range(1, 10) IF edge / 10 < score])::INT AS bin,
       count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS positive_rate
FROM ({VALID_SCORES}) GROUP BY ALL
"""

SCORE_DISTRIBUTION = f"""
SELECT model_name, label, bin, lo + bin * width AS bin_start, count(*) AS n_rows,
       count(*) / nullif(width * n, 0) AS density
FROM (SELECT *, (hi - lo) / 50 AS width,
             CASE WHEN hi = lo THEN 0 ELSE least(floor(50 * (score - lo) / (hi - lo)), 49) END::INT AS bin
      FROM (SELECT *, min(score) OVER class AS lo, max(score) OVER class AS hi, count(*) OVER class AS n
            FROM ({VALID_SCORES}) WINDOW class AS (PARTITION BY model_name, label)))
GROUP BY model_name, label, bin, lo, width, n
"""
