"""DuckDB reference queries for the `plans.profiling` jobs that return exact results."""

from cartcast.operators.features import BASE_FEATURES
from cartcast.plans.events_sql import (
    CLEAN_EVENTS,
    CUTOFF,
    EVENT_FIELDS,
    IN_PREDICTION_WINDOW,
    IS_MODELLED,
    PARSED_LOG,
    PURCHASE_SESSIONS,
    SESSION_STATS,
    TIDY_EVENTS,
    WINDOW_END,
)
from cartcast.plans.users_sql import TRAINING_SET_BASE, TRAINING_SET_COUNTS
from cartcast.sources.schema import EVENT_COLUMNS

_WINDOW_NAME = f"CASE WHEN event_time < {CUTOFF} THEN 'observation' WHEN event_time < {WINDOW_END} THEN 'prediction' ELSE 'later' END"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_missing,
           round_even(1000 * n_missing / nullif(n_rows, 0), 0) / 10 AS missing_pct, count(DISTINCT {name}) AS n_distinct
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM shop_events)
    """ for name in EVENT_COLUMNS)

CLEANING_AUDIT = f"""
SELECT (SELECT count(*) FROM shop_events) AS n_raw,
       (SELECT count(*) - count(event_time) FROM ({PARSED_LOG})) AS n_bad_time,
       (SELECT count(event_time) FROM ({PARSED_LOG})) - count(*) AS n_repeats,
       count(*) FILTER (({IS_MODELLED}) IS NOT TRUE) AS n_other_category,
       count(*) FILTER ({IS_MODELLED}) AS n_clean,
       count(*) FILTER (price <= 0) AS n_nonpositive_price,
       count(*) - count(price) AS n_null_price,
       count(*) FILTER (brand = 'unknown') AS n_unknown_brand,
       n_clean / nullif(count(*), 0) AS kept_share
FROM ({TIDY_EVENTS})
"""

DUPLICATE_REPORT = f"""
SELECT event_id, min(event_id) OVER copies AS first_event_id,
       row_number() OVER (copies ORDER BY event_id) AS copy_no, count(*) OVER copies AS n_copies
FROM shop_events WINDOW copies AS (PARTITION BY {EVENT_FIELDS}) QUALIFY copy_no > 1
"""

EVENT_TYPE_SHARES = """
SELECT event_type, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share, count(DISTINCT user_id) AS n_users
FROM shop_events GROUP BY event_type
"""

MEASURE_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM ({source_sql}))
    """
    for measure, column, source_sql in [
        ("price", "price", TIDY_EVENTS),
        ("session_duration", "session_duration", SESSION_STATS),
        ("session_events", "session_events", SESSION_STATS),
        ("purchase_session_duration", "session_duration", PURCHASE_SESSIONS),
        ("purchase_session_events", "session_events", PURCHASE_SESSIONS),
    ]
)

SESSION_SIZE_DENSITY = f"""
WITH sizes AS (
    SELECT 'all' AS population, session_events AS size FROM ({SESSION_STATS})
    UNION ALL SELECT 'purchase', session_events FROM ({PURCHASE_SESSIONS}) WHERE session_events IS NOT NULL),
shapes AS (
    SELECT population, stddev_samp(size) * pow(count(*), -0.2) AS bandwidth,
           min(size) - 3 * bandwidth AS lo, max(size) + 3 * bandwidth AS hi
    FROM sizes GROUP BY population HAVING count(DISTINCT size) > 1),
grid AS (SELECT *, lo + (hi - lo) * point_no / 199 AS x
         FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)),
curve AS (
    SELECT population, point_no, x, bandwidth,
           avg(exp(-pow(x - size, 2) / (2 * pow(bandwidth, 2))) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN sizes USING (population) GROUP BY ALL)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curve
"""

CATEGORY_PURCHASES = f"""
SELECT *, 100 * n_purchases / nullif(sum(n_purchases) OVER (), 0) AS purchase_pct, (n_purchases = 0)::INT AS is_unsold,
       row_number() OVER (ORDER BY n_purchases DESC, category_code) AS category_rank
FROM (SELECT category_code, count(*) FILTER (event_type = 'purchase') AS n_purchases
      FROM ({TIDY_EVENTS}) WHERE category_code IS NOT NULL GROUP BY category_code)
"""

CATEGORY_PATTERN_COUNTS = f"""
SELECT category_code, split_part(category_code, '.', 1) AS main_category, count(*) AS n_events,
       count(*) / sum(count(*)) OVER () AS share
FROM ({TIDY_EVENTS}) WHERE regexp_matches(category_code, 'electronics|computers|appliances') GROUP BY category_code
"""

TOP_BRANDS = f"""
SELECT brand, count(*) AS n_events, row_number() OVER (ORDER BY count(*) DESC, brand)::INT AS brand_rank
FROM ({TIDY_EVENTS}) WHERE brand <> 'unknown' GROUP BY brand QUALIFY brand_rank <= 20
"""


def _histogram_sql(source_sql: str, value_expr: str, bins: int, count_col: str) -> str:
    return f"""
    WITH known AS (SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi
                   FROM (SELECT ({value_expr})::DOUBLE AS x FROM ({source_sql})) WHERE x IS NOT NULL),
    placed AS (
        SELECT x, CASE WHEN hi = lo THEN 0 ELSE least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) END::INT AS bin
        FROM known),
    bins AS (SELECT *, unnest(range({bins}))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM known))
    SELECT bin, lo + bin * (hi - lo) / {bins} AS bin_start, lo + (bin + 1) * (hi - lo) / {bins} AS bin_end,
           count(x) AS {count_col}
    FROM bins LEFT JOIN placed USING (bin) GROUP BY ALL
    """


PRICE_HISTOGRAM = _histogram_sql(TIDY_EVENTS, "price", 100, "n_events")

PURCHASE_SESSION_HISTOGRAMS = f"""
SELECT 'events' AS measure, * FROM ({_histogram_sql(PURCHASE_SESSIONS, "session_events", 30, "n_purchases")})
UNION ALL
SELECT 'minutes', * FROM ({_histogram_sql(PURCHASE_SESSIONS, "session_duration / 60", 40, "n_purchases")})
"""

WINDOW_SUMMARY = f"""
SELECT {_WINDOW_NAME} AS window_name, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (event_type = 'purchase') AS n_buyers,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ({CLEAN_EVENTS}) GROUP BY window_name
"""

WINDOW_BUYER_FLAGS = f"""
SELECT {_WINDOW_NAME} AS window_name, user_id, (count(*) FILTER (event_type = 'purchase') > 0)::INT AS bought
FROM ({CLEAN_EVENTS}) WHERE event_time < {WINDOW_END} GROUP BY ALL
"""

LABEL_COVERAGE = f"""
SELECT n_observed, n_buyers, n_positive, n_buyers - n_positive AS n_unobserved_buyers,
       n_observed - n_positive AS n_negative, n_positive / nullif(n_observed, 0) AS positive_rate,
       n_positive / nullif(n_buyers, 0) AS coverage
FROM (SELECT count(*) AS n_observed, count(*) FILTER (label = 1) AS n_positive,
             (SELECT count(DISTINCT user_id) FROM ({CLEAN_EVENTS})
              WHERE event_type = 'purchase' AND {IN_PREDICTION_WINDOW}) AS n_buyers
      FROM ({TRAINING_SET_BASE}))
"""

LEAKAGE_AUDIT = f"""
WITH tidy AS ({TIDY_EVENTS}),
past AS (FROM tidy WHERE event_time < {CUTOFF}), future AS (FROM tidy WHERE event_time >= {CUTOFF})
SELECT (SELECT min(event_time) FROM past) AS past_first, (SELECT max(event_time) FROM past) AS past_last,
       (SELECT min(event_time) FROM future) AS future_first, (SELECT max(event_time) FROM future) AS future_last,
       count(*) AS n_past_users, (SELECT count(DISTINCT user_id) FROM future) AS n_future_users,
       count(*) FILTER (user_id IN (SELECT user_id FROM future)) AS n_shared_users,
       CASE WHEN count(DISTINCT total_purchases) > 1 AND count(DISTINCT label) > 1
            THEN corr(total_purchases, label) END AS purchase_label_corr
FROM ({TRAINING_SET_COUNTS})
"""


def unpivot_sql(columns: list[str], name_col: str, value_col: str) -> str:
    """Build SELECT expressions that unpivot `columns` into name/value rows."""
    return f"unnest({columns}) AS {name_col}, unnest([{', '.join(columns)}]::DOUBLE[]) AS {value_col}"


def correlation_matrix_sql(source_sql: str, id_col: str, columns: list[str]) -> str:
    """Build a query for the pairwise correlations of `columns` in `source_sql`."""
    return f"""
    WITH cells AS (FROM (SELECT {id_col}, {unpivot_sql(columns, "name", "x")} FROM ({source_sql})) WHERE x IS NOT NULL),
    pairs AS (SELECT a.name AS column_a, b.name AS column_b, a.x, b.x AS y FROM cells a JOIN cells b USING ({id_col})),
    matrix AS (SELECT *, unnest({columns}) AS column_b FROM (SELECT unnest({columns}) AS column_a))
    SELECT column_a, column_b, count(x) AS n_pairs,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM matrix LEFT JOIN pairs USING (column_a, column_b) GROUP BY ALL
    """


FEATURE_CORRELATIONS = correlation_matrix_sql(
    TRAINING_SET_BASE, "user_id", [*BASE_FEATURES, "label"]
)

CLASS_PROFILE = f"""
SELECT label, feature, count(*) AS n_users, count(x) AS n_values, avg(x) AS mean_value
FROM (SELECT label, {unpivot_sql(list(BASE_FEATURES), "feature", "x")} FROM ({TRAINING_SET_BASE})) GROUP BY ALL
"""
