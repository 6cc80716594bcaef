"""Session aggregations. A session is one user's events with the same shop-assigned session id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import named_columns
from cartcast.functions.times import elapsed
from cartcast.operators.cleaning import standardise_and_deduplicate
from cartcast.operators.ranking import add_row_numbers
from cartcast.settings import Windows

SESSION_DURATION = elapsed("session_start", "session_end")

_EVENT_COUNTS = {
    "session_events": "count(*)",
    "n_typed": "count(event_type)",
    "n_views": "count_if(event_type = 'view')",
    "n_carts": "count_if(event_type = 'cart')",
    "n_purchases": "count_if(event_type = 'purchase')",
}


def summarise_sessions(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the start time, end time and event counts per user and session.

    A user's events without a session are grouped into one row with a null session id. They count
    as activity, but not as a session.
    """
    return events.groupBy(*extra_keys, "user_id", "user_session").agg(
        *named_columns(
            session_start="min(event_time)",
            session_end="max(event_time)",
            **_EVENT_COUNTS,
        )
    )


def summarise_activity(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the `summarise_sessions` rows (null `day`) plus one row per user and active `day` (null session).

    Keeping both grains in one table lets sessions and days be counted together without distinct aggregates.
    """
    exploded = events.selectExpr(
        "*", "explode_outer(array(NULL, date(event_time))) AS day"
    )
    by_session_or_day = exploded.withColumn(
        "user_session", F.expr("if(day IS NULL, user_session, NULL)")
    )
    return summarise_sessions(by_session_or_day, [*extra_keys, "day"])


def merge_activity(summaries: DataFrame) -> DataFrame:
    """Merge `summarise_activity` results from disjoint parts of a log into a summary of the full log."""
    sums = {name: f"sum({name})" for name in _EVENT_COUNTS}
    return summaries.groupBy("day", "user_id", "user_session").agg(
        *named_columns(
            session_start="min(session_start)", session_end="max(session_end)", **sums
        )
    )


def session_stats(events: DataFrame) -> DataFrame:
    """Return each session's start, end, event count and duration in seconds. An id shared by two users is two sessions."""
    return summarise_sessions(events.filter("user_session IS NOT NULL")).selectExpr(
        "user_id",
        "user_session",
        "session_start",
        "session_end",
        "session_events",
        f"{SESSION_DURATION} AS session_duration",
    )


def rank_long_sessions(sessions: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return sessions longer than `threshold_seconds`, ranked by descending duration."""
    long_sessions = sessions.filter(f"session_duration > {threshold_seconds}").select(
        "user_id", "user_session", "session_events", "session_duration"
    )
    return add_row_numbers(
        long_sessions,
        [F.desc("session_duration"), "user_id", "user_session"],
        "duration_rank",
    )


def purchases_with_sessions(
    event_log: DataFrame, sessions: DataFrame, windows: Windows
) -> DataFrame:
    """Left join purchases in the prediction window to `session_stats` on session id only, ignoring the user."""
    purchases = standardise_and_deduplicate(event_log).filter(
        f"event_type = 'purchase' AND {windows.prediction}"
    )
    stat_cols = ["session_start", "session_end", "session_events", "session_duration"]
    # Give each purchase without a session a unique join key to avoid skew on null keys.
    keyed_purchases = purchases.selectExpr(
        "*", "coalesce(concat('=', user_session), string(event_id)) AS session_key"
    )
    keyed_sessions = sessions.selectExpr(
        "concat('=', user_session) AS session_key",
        "user_id AS session_user_id",
        *stat_cols,
    )
    return keyed_purchases.join(keyed_sessions, "session_key", "left").select(
        "event_id", "user_id", "user_session", "session_user_id", *stat_cols
    )
