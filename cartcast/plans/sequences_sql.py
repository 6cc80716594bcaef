"""DuckDB SQL equivalents of the jobs in `plans.sequences`."""

from cartcast.operators.sequences import CATEGORY_MEASURES
from cartcast.plans.events_sql import CLEAN_EVENTS, TIDY_EVENTS
from cartcast.plans.profiling_sql import unpivot_sql, correlation_matrix_sql
from cartcast.settings import EVENT_TYPES


def _visits_sql(events_sql: str, *extra_keys: str) -> str:
    return f"""
    SELECT {", ".join(["user_id", "user_session", *extra_keys])}, min(event_id) AS sequence_id, count(*) AS n,
           list(event_type ORDER BY event_time, event_id) AS types,
           list(event_time ORDER BY event_time, event_id) AS times,
           epoch(max(event_time)) - epoch(min(event_time)) AS duration,
           avg(price) AS mean_price, quantile_cont(price, [0.25, 0.5, 0.75]) AS quartiles
    FROM ({events_sql}) WHERE user_session IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
    """


def _transition_count_sql(src: str, dst: str) -> str:
    return f"len([i FOR i IN range(1, n) IF types[i] = '{src}' AND types[i + 1] = '{dst}'])"


def _event_count_sql(event_type: str) -> str:
    return f"len([t FOR t IN types IF t = '{event_type}'])"


_CATEGORY_VISITS = _visits_sql(CLEAN_EVENTS, "category_id")
_PRODUCT_VISITS = _visits_sql(CLEAN_EVENTS, "category_id", "product_id")

CATEGORY_SEQUENCES = f"""
SELECT sequence_id, user_id, user_session, category_id,
       CASE WHEN n = 1 THEN 'one_view' ELSE array_to_string(types[:n - 1], ' ') END AS seq,
       types[n] AS target, (target = 'purchase')::INT AS label, greatest(n - 1, 1) AS sequence_len, n AS nb_product,
       duration, duration / sequence_len AS duration_mean_sec, quartiles[2] AS price_median,
       quartiles[3] - quartiles[1] AS price_iqr, price_iqr / nullif(price_median, 0) AS price_dispersion
FROM ({_CATEGORY_VISITS})
"""

PRODUCT_SEQUENCES = f"""
SELECT sequence_id, user_id, user_session, category_id, product_id,
       CASE WHEN n = 1 THEN 'nothing' ELSE array_to_string(types[:n - 1], ' ') END AS sequence_event,
       (types[n] = 'purchase')::INT AS label, n AS sequence_len, duration, duration / n AS duration_mean_second,
       mean_price AS price
FROM ({_PRODUCT_VISITS}) WHERE n < 8
"""

PRODUCT_SEQUENCE_CORRELATIONS = correlation_matrix_sql(
    PRODUCT_SEQUENCES,
    "sequence_id",
    ["sequence_len", "duration", "duration_mean_second", "price"],
)

SEQUENCE_FREQUENCIES = f"""
SELECT path, count(*) AS n_sequences, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT user_session) FILTER (duration > 120) AS n_slow_sessions
FROM (SELECT *, array_to_string(types, ' ') AS path FROM ({_PRODUCT_VISITS})) GROUP BY path
"""

INFERENCE_SEQUENCES = f"""
SELECT user_id, user_session, category_id, types AS event_types,
       CASE WHEN n = 1 THEN 'one_view' ELSE array_to_string(types, ' ') END AS seq
FROM ({_CATEGORY_VISITS})
"""

FIRST_STEPS_WIDE = f"""
SELECT user_id, user_session, {", ".join(f"coalesce(types[{i}], ' ') AS event{i}" for i in range(1, 9))},
       {", ".join(f"coalesce(strftime(times[{i}], '%Y-%m-%d %H:%M:%S'), ' ') AS time{i}" for i in range(1, 9))}
FROM ({_visits_sql(CLEAN_EVENTS)})
"""

_EVENT_TYPE_PAIRS = [(src, dst) for src in EVENT_TYPES for dst in EVENT_TYPES]
_OUTGOING_TRANSITION_TOTALS = {
    src: " + ".join(f"trans_{src}_to_{dst}" for dst in EVENT_TYPES)
    for src in EVENT_TYPES
}

SESSION_TRANSITIONS = f"""
SELECT *,
       {", ".join(f"coalesce(trans_{src}_to_{dst} / nullif({_OUTGOING_TRANSITION_TOTALS[src]}, 0), 0) AS prob_{src}_to_{dst}" for src, dst in _EVENT_TYPE_PAIRS)}
FROM (SELECT user_id, user_session, {", ".join(f"{_transition_count_sql(src, dst)} AS trans_{src}_to_{dst}" for src, dst in _EVENT_TYPE_PAIRS)}
      FROM ({_visits_sql(TIDY_EVENTS)}))
"""

SESSION_CART_FEATURES = f"""
SELECT user_id, user_session, (types[n] = 'cart')::INT AS last_event_is_cart,
       (types[n] = 'view')::INT AS last_event_is_view, (types[n] = 'remove_from_cart')::INT AS last_event_is_remove,
       coalesce(removes / nullif(carts, 0), 0) AS hesitation_ratio,
       (carts > 0 AND types[n] <> 'purchase')::INT AS cart_abandoned,
       coalesce(list_position(types, 'cart') > list_position(types, 'view') AND removes = 0, false)::INT
           AS view_cart_direct,
       coalesce((list_position(types, 'cart') - 1) / n, 1) AS first_cart_depth,
       coalesce((n - list_position(list_reverse(types), 'cart')) / n, 1) AS last_cart_depth,
       list_entropy(types) AS seq_entropy,
       ({_transition_count_sql("view", "cart")} > 0)::INT AS has_view_cart_bigram,
       ({_transition_count_sql("cart", "remove_from_cart")} > 0)::INT AS has_cart_remove_bigram,
       ({_transition_count_sql("cart", "view")} > 0)::INT AS has_cart_view_bigram
FROM (SELECT *, {_event_count_sql("cart")} AS carts, {_event_count_sql("remove_from_cart")} AS removes
      FROM ({_visits_sql(TIDY_EVENTS)}))
"""

STEP_TIME_FEATURES = f"""
SELECT sequence_id, (i - 1)::INT AS step_no, types[i] AS event_type, times[i] AS event_time, times[n] AS target_time,
       CASE WHEN i = 1 THEN 0 ELSE ln(1 + epoch(times[i]) - epoch(times[i - 1])) / ln(3601) END AS gap_norm,
       ln(1 + epoch(times[i]) - epoch(times[1])) / ln(86401) AS elapsed_norm,
       CASE WHEN n = 2 THEN 0 ELSE (i - 1) / (n - 2) END AS position_norm
FROM (SELECT *, unnest(range(1, n)) AS i FROM ({_CATEGORY_VISITS})
      WHERE length(array_to_string(types[:n - 1], ' ')) < 80)
"""

NONFINITE_REPORT = f"""
WITH unguarded AS (SELECT * REPLACE (price_iqr / price_median AS price_dispersion) FROM ({CATEGORY_SEQUENCES})),
cells AS (SELECT sequence_id, {unpivot_sql(list(CATEGORY_MEASURES), "measure", "x")} FROM unguarded)
SELECT measure, count(*) FILTER (isinf(x)) AS n_infinite,
       count(sequence_id) FILTER (x IS NULL OR isnan(x)) AS n_missing,
       count(*) FILTER (isfinite(x)) AS n_finite, max(x) FILTER (isfinite(x)) AS max_finite
FROM (SELECT unnest({list(CATEGORY_MEASURES)}) AS measure) LEFT JOIN cells USING (measure) GROUP BY measure
"""
