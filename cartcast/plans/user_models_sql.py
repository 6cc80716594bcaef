"""DuckDB SQL equivalents of the jobs in `plans.user_models` that require no model training."""

from cartcast.plans.preparation_sql import random_order_sql
from cartcast.plans.users_sql import TRAINING_SET_COUNTS

SPLIT_COUNT_USERS = f"""
SELECT *, row_number() OVER ({random_order_sql("user_id")}) <= ceil(count(*) OVER () / 5) AS is_test
FROM ({TRAINING_SET_COUNTS})
"""

MAJORITY_BASELINE = f"""
SELECT predicted_label, n_train, n_test, CASE WHEN predicted_label = 1 THEN rate ELSE 1 - rate END AS accuracy,
       CASE WHEN rate > 0 AND rate < 1 THEN 0.5::DOUBLE END AS roc_auc, nullif(rate, 0) AS average_precision
FROM (SELECT coalesce(avg(label) FILTER (NOT is_test) > 0.5, false)::INT AS predicted_label,
             count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
             avg(label) FILTER (is_test) AS rate
      FROM ({SPLIT_COUNT_USERS}))
"""
