"""DuckDB SQL equivalents of the jobs in `plans.users`. Each helper builds SQL around an events subquery."""

from cartcast.operators.features import BASE_FEATURES, FULL_FEATURES, MID_FEATURES
from cartcast.plans.events_sql import (
    CLEAN_EVENTS,
    CUTOFF,
    IN_PREDICTION_WINDOW,
    TIDY_EVENTS,
    TOP_CATEGORY_EVENTS,
    session_stats_sql,
)


def _observed_events_sql(events_sql: str) -> str:
    return f"SELECT * FROM ({events_sql}) WHERE event_time < {CUTOFF}"


def _label_sql(events_sql: str, window_filter: str = IN_PREDICTION_WINDOW) -> str:
    return f"(user_id IN (SELECT user_id FROM ({events_sql}) WHERE event_type = 'purchase' AND {window_filter}))::INT AS label"


def _count_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, count(event_type) AS total_events,
           count(*) FILTER (event_type = 'view') AS total_views,
           count(*) FILTER (event_type = 'cart') AS total_carts,
           count(*) FILTER (event_type = 'remove_from_cart') AS total_remove,
           count(*) FILTER (event_type = 'purchase') AS total_purchases,
           count(DISTINCT user_session) AS n_sessions, count(DISTINCT event_time::DATE) AS n_days_active
    FROM ({events_sql}) GROUP BY user_id
    """


def _conversion_features_sql(events_sql: str) -> str:
    return f"""
    SELECT *, (total_carts > 0)::INT AS has_ever_carted, (total_purchases > 0)::INT AS has_ever_purchased,
           total_carts / coalesce(nullif(total_views, 0), 1) AS view_to_cart_ratio,
           total_purchases / coalesce(nullif(total_carts, 0), 1) AS cart_to_purchase_ratio
    FROM ({_count_features_sql(events_sql)})
    """


def _session_features_sql(events_sql: str, session_filter: str = "true") -> str:
    return f"""
    SELECT user_id, avg(session_duration) AS avg_session_duration,
           median(session_duration) AS median_session_duration, max(session_duration) AS max_session_duration,
           avg(session_events) AS avg_events_per_session, max(session_events) AS max_events_per_session,
           count(*) AS total_sessions_clean
    FROM ({session_stats_sql(events_sql)}) WHERE {session_filter} GROUP BY user_id
    """


def _diversity_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, count(DISTINCT product_id) AS unique_products, count(DISTINCT category_id) AS unique_categories,
           count(DISTINCT brand) AS unique_brands,
           1 - count(DISTINCT product_id) / coalesce(nullif(count(event_type), 0), 1) AS product_revisit_rate,
           count(*) FILTER (brand <> 'unknown') / count(*) AS brand_known_ratio
    FROM ({events_sql}) GROUP BY user_id
    """


def _price_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, avg(price) AS avg_price, median(price) AS median_price, max(price) AS max_price,
           min(price) AS min_price, max(price) - min(price) AS price_range,
           CASE WHEN count(DISTINCT price) > 1 THEN stddev_samp(price) ELSE 0 END AS std_price
    FROM ({events_sql}) GROUP BY user_id
    """


def _time_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, epoch(max(event_time)) AS last_event_ts, epoch(min(event_time)) AS first_event_ts,
           first(hour(event_time) ORDER BY in_hour DESC, hour(event_time))::INT AS preferred_hour,
           count(*) FILTER (isodow(event_time) > 5) / count(*) AS weekend_ratio,
           (epoch({CUTOFF}) - last_event_ts) / 86400 AS recency_days,
           (last_event_ts - first_event_ts) / 86400 AS tenure_days
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, hour(event_time)) AS in_hour FROM ({events_sql}))
    GROUP BY user_id
    """


def _funnel_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, max(stage) AS max_funnel_stage,
           last(stage ORDER BY event_time, event_id) FILTER (stage IS NOT NULL) AS last_event_stage,
           coalesce(min(age) FILTER (stage = 1), 999) AS days_since_last_cart,
           coalesce(min(age) FILTER (stage = 2), 999) AS days_since_last_purchase
    FROM (SELECT *, (list_position(['view', 'cart', 'purchase'], event_type) - 1)::INT AS stage,
                 (epoch({CUTOFF}) - epoch(event_time)) / 86400 AS age
          FROM ({events_sql}))
    GROUP BY user_id
    """


def _trend_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, count(*) FILTER (epoch(event_time) < midpoint) AS events_first_half,
           count(*) FILTER (epoch(event_time) >= midpoint) AS events_second_half,
           (events_second_half + 1) / (events_first_half + 1) AS activity_trend,
           count(event_type) / count(DISTINCT event_time::DATE) AS events_per_day
    FROM (SELECT *, (epoch(min(event_time) OVER ()) + epoch({CUTOFF})) / 2 AS midpoint FROM ({events_sql}))
    GROUP BY user_id
    """


def _base_features_sql(events_sql: str) -> str:
    return f"""
    SELECT user_id, {", ".join(BASE_FEATURES)}
    FROM ({_conversion_features_sql(events_sql)}) LEFT JOIN ({_session_features_sql(events_sql)}) USING (user_id)
    """


_OBSERVED_EVENTS = _observed_events_sql(CLEAN_EVENTS)
_FROM_OBSERVED_CTE = "FROM seen"
_SESSION_DURATION_FILTER = "session_duration <= 64800"

USER_FEATURES_BASE = _base_features_sql(CLEAN_EVENTS)
USER_SESSION_FEATURES = _session_features_sql(
    _OBSERVED_EVENTS, _SESSION_DURATION_FILTER
)
USER_DIVERSITY_FEATURES = _diversity_features_sql(_OBSERVED_EVENTS)
USER_PRICE_FEATURES = _price_features_sql(_OBSERVED_EVENTS)
USER_TIME_FEATURES = _time_features_sql(_OBSERVED_EVENTS)
USER_FUNNEL_FEATURES = _funnel_features_sql(_OBSERVED_EVENTS)
USER_ACTIVITY_TREND = _trend_features_sql(_OBSERVED_EVENTS)

TRAINING_SET_BASE = f"SELECT *, {_label_sql(CLEAN_EVENTS)} FROM ({_base_features_sql(_OBSERVED_EVENTS)})"

COMPACT_TRAINING_SET = f"""
SELECT user_id, {", ".join(f"{name}::FLOAT AS {name}" for name in BASE_FEATURES)}, label FROM ({TRAINING_SET_BASE})
"""

TRAINING_SET_COUNTS = f"""
SELECT *, {_label_sql(TIDY_EVENTS, f"event_time >= {CUTOFF}")} FROM ({_count_features_sql(_observed_events_sql(TIDY_EVENTS))})
"""

TRAINING_SET_MID = f"""
WITH seen AS ({_OBSERVED_EVENTS})
SELECT user_id, {", ".join(MID_FEATURES)}, label
FROM ({TRAINING_SET_BASE})
JOIN ({_diversity_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
JOIN ({_price_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
JOIN ({_time_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM ({session_stats_sql(_FROM_OBSERVED_CTE)}) WHERE session_duration >= 64800)
"""

TRAINING_SET_FULL = f"""
WITH best_sellers AS ({TOP_CATEGORY_EVENTS}), seen AS ({_observed_events_sql("FROM best_sellers")})
SELECT user_id, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FULL_FEATURES)}, {_label_sql("FROM best_sellers")}
FROM ({_conversion_features_sql(_FROM_OBSERVED_CTE)})
LEFT JOIN ({_session_features_sql(_FROM_OBSERVED_CTE, _SESSION_DURATION_FILTER)}) USING (user_id)
JOIN ({_diversity_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
JOIN ({_price_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
JOIN ({_time_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
JOIN ({_funnel_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
JOIN ({_trend_features_sql(_FROM_OBSERVED_CTE)}) USING (user_id)
"""
