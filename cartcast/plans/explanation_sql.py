"""DuckDB reference queries for the `plans.explanation` jobs that can be expressed in SQL."""

from cartcast.operators.features import BASE_FEATURES
from cartcast.plans.scoring_sql import unpivot_features_sql, latest
from cartcast.plans.users_sql import USER_FEATURES_BASE

TREE_SPLIT_IMPORTANCE = f"""
SELECT *, n_splits / nullif(sum(n_splits) OVER (PARTITION BY model_id), 0) AS share,
       row_number() OVER (PARTITION BY model_id ORDER BY n_splits DESC, feature)::INT AS feature_rank
FROM (SELECT model_id, name AS feature, len([node FOR node IN nodes IF node.feature = name]) AS n_splits
      FROM (SELECT *, unnest({list(BASE_FEATURES)}) AS name FROM tree_models))
"""

LINEAR_ATTRIBUTIONS = f"""
SELECT user_id, feature, feature_value, weight * (feature_value - mean) / spread AS attribution,
       intercept + sum(weight * (mean - center) / spread) OVER (PARTITION BY user_id) AS base_value
FROM (SELECT *, coalesce(x, fill) AS feature_value, avg(coalesce(x, fill)) OVER (PARTITION BY feature) AS mean
      FROM (SELECT intercept, unnest(terms, recursive := true) FROM {latest("linear_models")})
      JOIN ({unpivot_features_sql(USER_FEATURES_BASE)}) USING (feature))
"""
