"""DuckDB reference queries for the `plans.scoring` jobs that read the event log."""

from cartcast.operators.features import BASE_FEATURES
from cartcast.plans.preparation_sql import STRATIFIED_SPLIT, random_order_sql
from cartcast.plans.profiling_sql import unpivot_sql
from cartcast.plans.sequences_sql import CATEGORY_SEQUENCES, INFERENCE_SEQUENCES
from cartcast.plans.users_sql import USER_FEATURES_BASE


def latest(models_table: str) -> str:
    """Build a subquery that selects the latest model in `models_table`."""
    return f"(FROM {models_table} ORDER BY saved_as DESC, model_id DESC LIMIT 1)"


def unpivot_features_sql(users_sql: str) -> str:
    """Build a query that unpivots the base features of `users_sql` into (`user_id`, `feature`, `x`) rows."""
    return f"SELECT user_id, {unpivot_sql(list(BASE_FEATURES), 'feature', 'x')} FROM ({users_sql})"


def tree_margins_sql(models_table: str, users_sql: str) -> str:
    """Build a query for the margin per user and tree model, traversing each tree with a recursive CTE."""
    return f"""
    WITH RECURSIVE cells AS MATERIALIZED ({unpivot_features_sql(users_sql)}),
    nodes AS MATERIALIZED (SELECT model_id, intercept, unnest(nodes, recursive := true) FROM {models_table}),
    walk AS (
        SELECT user_id, unnest((SELECT list({{model_id: model_id, tree_no: tree_no, node_no: node_no}})
                                FROM nodes WHERE node_no = 0), recursive := true)
        FROM (SELECT DISTINCT user_id FROM cells)
        UNION ALL
        SELECT user_id, model_id, tree_no, CASE WHEN coalesce(x <= threshold, null_left) THEN left_no ELSE right_no END
        FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN cells USING (user_id, feature))
    SELECT user_id, model_id, intercept + sum(leaf_value) AS margin
    FROM walk JOIN nodes USING (model_id, tree_no, node_no) GROUP BY user_id, model_id, intercept
    """


def linear_margins_sql(models_table: str, users_sql: str) -> str:
    """Build a query for the margin per user and linear model."""
    return f"""
    SELECT user_id, model_id, intercept + sum(weight * (coalesce(x, fill) - center) / spread) AS margin
    FROM (SELECT model_id, intercept, unnest(terms, recursive := true) FROM {models_table})
    JOIN ({unpivot_features_sql(users_sql)}) USING (feature) GROUP BY user_id, model_id, intercept
    """


USER_SCORES = f"""
SELECT user_id, model_id, (probability >= 0.5)::INT AS prediction, probability
FROM (SELECT *, 1 / (1 + exp(-margin)) AS probability FROM ({tree_margins_sql(latest("tree_models"), USER_FEATURES_BASE)}))
"""

PICKED_USER_SCORES = f"""
SELECT pick_id, user_id, coalesce(n_rows, 0) AS n_rows, prediction, round_even(100 * probability, 2) AS percent
FROM picked_users
LEFT JOIN (SELECT user_id, count(*) AS n_rows FROM shop_events GROUP BY user_id) USING (user_id)
LEFT JOIN ({USER_SCORES}) USING (user_id)
"""

CLASS_EXEMPLARS = f"""
SELECT shop_events.*, label
FROM shop_events
JOIN (SELECT label, last(user_id {random_order_sql("user_id")}) AS user_id
      FROM ({STRATIFIED_SPLIT}) WHERE split = 'test' GROUP BY label) USING (user_id)
"""

OPEN_SEQUENCE_SCORES = f"""
WITH visits AS (
    SELECT user_id, user_session, category_id, whole.seq,
           MAP {{'sequence_len': nb_product, 'nb_product': nb_product, 'duration_mean_sec': duration / nb_product,
                'price_median': price_median, 'price_dispersion': price_dispersion}} AS measures
    FROM ({CATEGORY_SEQUENCES}) JOIN ({INFERENCE_SEQUENCES}) AS whole USING (user_id, user_session, category_id)
),
margins AS (
    SELECT user_id, user_session, category_id, model_id,
           intercept
           + coalesce(list_sum([s.weight FOR s IN category_slots IF s.category_id = visits.category_id]), 0)
           + coalesce(list_sum([s.weight FOR s IN seq_slots IF s.seq = visits.seq]), 0)
           + coalesce(list_sum([t.weight * (coalesce(measures[t.feature], t.fill) - t.center) / t.spread
                                FOR t IN terms]), 0) AS margin
    FROM visits, {latest("sequence_models")}
)
SELECT *, 1 / (1 + exp(-margin)) AS probability, (probability >= 0.5)::INTEGER AS prediction FROM margins
"""
