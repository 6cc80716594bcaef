"""Jobs that produce event-level or session-level data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.times import DAY
from cartcast.operators import categories, cleaning, selection, sessions
from cartcast.operators.per_user import per_session
from cartcast.plans.common import resolve_output_dir, read_modelled_log
from cartcast.settings import MODELLED_CATEGORIES, TWO_DAY_WINDOWS, Windows
from cartcast.sources.schema import EVENT_COLUMNS
from cartcast.sources.tables import read_event_log


def clean_events(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[str] = MODELLED_CATEGORIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse timestamps, fill missing brands, deduplicate, flag valid prices and filter to the modelled categories.

    Rows with unparseable timestamps are written unchanged to `quarantine`, so none are silently dropped.
    """
    raw_events = read_event_log(spark, data_dir)
    cleaning.get_invalid_rows(raw_events).write.parquet(
        f"{resolve_output_dir(spark, 'clean_events', output_dir)}/quarantine"
    )
    return cleaning.clean(raw_events, codes)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, category level and funnel stage dimensions for each standardised, deduplicated event."""
    return cleaning.enrich(
        cleaning.standardise_and_deduplicate(read_event_log(spark, data_dir))
    ).drop(*EVENT_COLUMNS)


def log_prefix(
    spark: SparkSession, data_dir: str, *, size: str | int = "200k", skip_last: int = 0
) -> DataFrame:
    """Take the first rows of the raw log for a quick experiment and number them by event time.

    `size` is a row count or one of the presets 200k, 1M, 10M and all. `skip_last` drops that
    many rows from the end of the selection.
    """
    raw_events = selection.first_rows(read_event_log(spark, data_dir), size)
    if skip_last:
        raw_events = selection.drop_last_rows(raw_events, skip_last)
    output_columns = ["event_time", "user_id", "event_type"]
    numbered_events = selection.number_by_time(
        cleaning.with_parsed_time(raw_events).select("event_id", *output_columns)
    )
    return numbered_events.select("event_id", "position", *output_columns)


def sort_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all cleaned events by user, session, product and time, and separately by time alone."""
    output_columns = [
        "user_id",
        "user_session",
        "product_id",
        "event_time",
        "event_type",
    ]
    events = cleaning.standardise_and_deduplicate(
        read_modelled_log(spark, data_dir)
    ).select("event_id", *output_columns)
    numbered_events = selection.number_by_journey(
        selection.number_by_time(events, "time_position")
    )
    return numbered_events.select(
        "event_id", "position", "time_position", *output_columns
    )


def top_category_events(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Return standardised, deduplicated events for the 15 best-selling categories.

    Categories are ranked only on purchases before the cutoff to avoid data leakage.
    """
    raw_events = read_event_log(spark, data_dir)
    return categories.events_of_ranked_categories(
        raw_events, categories.best_selling_categories(raw_events, windows)
    )


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's start time, end time, event count and duration from cleaned events."""
    return per_session(
        read_modelled_log(spark, data_dir),
        lambda events, _: sessions.session_stats(events),
    )


def long_sessions(
    spark: SparkSession, data_dir: str, *, seconds: int = DAY
) -> DataFrame:
    """Rank sessions longer than `seconds` (one day by default) by descending duration."""
    return sessions.rank_long_sessions(session_stats(spark, data_dir), seconds)


def purchase_sessions(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Join each purchase in the prediction window to the statistics of its full session."""
    return sessions.purchases_with_sessions(
        read_modelled_log(spark, data_dir), session_stats(spark, data_dir), windows
    )
