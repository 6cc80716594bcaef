"""DuckDB reference queries for `plans.events`."""

CUTOFF = "TIMESTAMP '2019-10-06'"
WINDOW_END = "TIMESTAMP '2019-10-08'"
IN_PREDICTION_WINDOW = f"(event_time >= {CUTOFF} AND event_time < {WINDOW_END})"
IS_MODELLED = """category_code IN ('electronics.smartphone', 'electronics.audio.headphone', 'electronics.video.tv',
    'electronics.clocks', 'computers.notebook')"""
EVENT_FIELDS = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"

PARSED_LOG = r"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?')
         THEN try_strptime(event_time[:19], '%Y-%m-%d %H:%M:%S') END AS event_time,
    CASE WHEN isfinite(price) THEN price END AS price)
FROM shop_events
"""

TIDY_EVENTS = f"""
SELECT min(event_id) AS event_id, {EVENT_FIELDS}
FROM (SELECT * REPLACE (CASE WHEN brand IS NULL OR brand = 'nan' THEN 'unknown' ELSE brand END AS brand)
      FROM ({PARSED_LOG}))
WHERE event_time IS NOT NULL
GROUP BY ALL
"""

CLEAN_EVENTS = f"""
SELECT *, (brand <> 'unknown')::INT AS has_brand, coalesce(price > 0, false)::INT AS has_valid_price
FROM ({TIDY_EVENTS}) WHERE {IS_MODELLED}
"""

ENRICHED_EVENTS = f"""
SELECT event_id, event_time::DATE AS event_date, strftime(event_time, '%H:%M:%S') AS time_of_day,
       dayname(event_time) AS day_name, hour(event_time)::INT AS hour, day(event_time)::INT AS day,
       (isodow(event_time) - 1)::INT AS dayofweek, (isodow(event_time) > 5)::INT AS is_weekend,
       epoch(event_time)::BIGINT AS epoch_seconds,
       string_split(category_code, '.')[1] AS category_lvl1,
       string_split(category_code, '.')[2] AS category_lvl2,
       string_split(category_code, '.')[3] AS category_lvl3,
       (list_position(['view', 'cart', 'purchase'], event_type) - 1)::INT AS event_rank
FROM ({TIDY_EVENTS})
"""

LOG_PREFIX = f"""
SELECT event_id, row_number() OVER (ORDER BY event_time NULLS LAST, event_id) AS position,
       event_time, user_id, event_type
FROM (SELECT * FROM ({PARSED_LOG}) ORDER BY event_id LIMIT 200000)
"""

SORTED_JOURNEYS = f"""
SELECT event_id,
       row_number() OVER (ORDER BY user_id, user_session NULLS LAST, product_id, event_time, event_id) AS position,
       row_number() OVER (ORDER BY event_time, event_id) AS time_position,
       user_id, user_session, product_id, event_time, event_type
FROM ({CLEAN_EVENTS})
"""

TOP_CATEGORY_EVENTS = f"""
WITH tidy AS ({TIDY_EVENTS}),
ranked AS (
    SELECT category_code, row_number() OVER (ORDER BY count(*) DESC, category_code)::INT AS category_rank
    FROM tidy
    WHERE event_type = 'purchase' AND event_time < {CUTOFF} AND category_code NOT IN ('nan', 'unknown')
    GROUP BY category_code)
SELECT tidy.*, category_rank FROM tidy JOIN ranked USING (category_code) WHERE category_rank <= 15
"""


def session_stats_sql(events_query: str) -> str:
    """Build a query that aggregates the events from `events_query` into per-session statistics."""
    return f"""
    SELECT user_id, user_session, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS session_events, epoch(max(event_time)) - epoch(min(event_time)) AS session_duration
    FROM ({events_query}) WHERE user_session IS NOT NULL GROUP BY ALL
    """


SESSION_STATS = session_stats_sql(CLEAN_EVENTS)

LONG_SESSIONS = f"""
SELECT user_id, user_session, session_events, session_duration,
       row_number() OVER (ORDER BY session_duration DESC, user_id, user_session) AS duration_rank
FROM ({SESSION_STATS}) WHERE session_duration > 86400
"""

PURCHASE_SESSIONS = f"""
SELECT event_id, e.user_id, e.user_session, s.user_id AS session_user_id,
       session_start, session_end, session_events, session_duration
FROM ({CLEAN_EVENTS}) e LEFT JOIN ({SESSION_STATS}) s ON e.user_session = s.user_session
WHERE event_type = 'purchase' AND {IN_PREDICTION_WINDOW}
"""
