"""Standardise, deduplicate and filter the raw event log.

A *valid* row has a parseable timestamp and a standardised brand and price. *Deduplicated* events are
valid rows with duplicates removed. *Clean* events are deduplicated events in the modelled categories.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from cartcast.functions import literals, named_columns
from cartcast.functions.events import category_level, funnel_stage, or_unknown
from cartcast.functions.numbers import finite_or_null
from cartcast.functions.times import calendar_fields, parse_time
from cartcast.settings import MODELLED_CATEGORIES
from cartcast.sources.schema import EVENT_COLUMNS, LOG_COLUMNS, require_columns


def _has_string_timestamps(log: DataFrame) -> bool:
    return isinstance(log.schema["event_time"].dataType, StringType)


def _event_time(log: DataFrame) -> str:
    """Return SQL that converts `event_time` from its source type to TIMESTAMP_NTZ in UTC."""
    match log.schema["event_time"].dataType:
        case StringType():
            return parse_time("event_time")
        case TimestampType():
            return "(TIMESTAMP_NTZ'1970-01-01 00:00:00' + unix_micros(event_time) * INTERVAL 1 MICROSECOND)"
        case _:
            return "CAST(event_time AS TIMESTAMP_NTZ)"


def with_parsed_time(log: DataFrame) -> DataFrame:
    """Parse `event_time`, setting invalid values to null. Already parsed timestamps pass through."""
    time_expr = _event_time(log)
    # Wrap the parsing in a generator so it runs once. Otherwise Spark inlines it into every later time filter.
    return log.withColumn(
        "event_time",
        F.expr(
            f"explode(array({time_expr}))" if _has_string_timestamps(log) else time_expr
        ),
    )


def filter_time_range(
    log: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter rows to [`start`, `end`) using a predicate that can be pushed down to the scan.

    Valid timestamp strings sort chronologically, so they are not parsed. Invalid ones may pass the filter.
    """
    time_expr = "event_time" if _has_string_timestamps(log) else _event_time(log)
    to_literal = (
        literals.time_text if _has_string_timestamps(log) else literals.timestamp
    )
    predicates = [
        f"{time_expr} {op} {to_literal(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound is not None
    ]
    return log.filter(" AND ".join(predicates or ["true"]))


def get_invalid_rows(log: DataFrame) -> DataFrame:
    """Return the unmodified rows that cleaning rejects for a missing or invalid timestamp."""
    return log.filter(f"{_event_time(log)} IS NULL")


def standardise(log: DataFrame, fill_unknown: Sequence[str] = ("brand",)) -> DataFrame:
    """Parse timestamps, null out non-finite prices and fill missing strings with 'unknown'. No rows are dropped."""
    require_columns(log.columns, EVENT_COLUMNS, "the event log")
    column_exprs = {"price": finite_or_null("price")} | {
        name: or_unknown(name) for name in fill_unknown
    }
    return with_parsed_time(log).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def get_valid_rows(log: DataFrame) -> DataFrame:
    """Return standardised rows with a valid timestamp. Use this to avoid a shuffle when duplicates don't matter."""
    return standardise(log).filter("event_time IS NOT NULL")


def deduplicate_events(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on the nine event columns and `within`, keeping the row with the lowest `event_id`.

    Partial aggregation removes duplicates before the shuffle, however many there are.
    """
    return (
        rows.groupBy(*within, *EVENT_COLUMNS)
        .agg(*named_columns(event_id="min(event_id)"))
        .selectExpr(*within, *LOG_COLUMNS)
    )


def standardise_and_deduplicate(log: DataFrame) -> DataFrame:
    """Return valid, deduplicated events across all categories."""
    return deduplicate_events(get_valid_rows(log))


def filter_categories(
    log: DataFrame, categories: Sequence[str] = MODELLED_CATEGORIES
) -> DataFrame:
    """Keep rows whose category code exactly matches one of `categories`."""
    return log.filter(F.col("category_code").isin(list(categories)))


def filter_categories_by_regex(log: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose category code contains a match for the regex `pattern`."""
    return log.filter(F.col("category_code").rlike(pattern))


def with_quality_flags(events: DataFrame) -> DataFrame:
    """Add flags for known brands and positive prices. No rows are dropped."""
    return events.withColumns(
        {
            "has_brand": F.expr("int(brand != 'unknown')"),
            "has_valid_price": F.expr("if(price > 0, 1, 0)"),
        }
    )


def clean(log: DataFrame, categories: Sequence[str] = MODELLED_CATEGORIES) -> DataFrame:
    """Return deduplicated events in `categories` with quality flags. This operation is idempotent."""
    require_columns(log.columns, LOG_COLUMNS, "the event log")
    return with_quality_flags(
        standardise_and_deduplicate(filter_categories(log, categories))
    )


def enrich(events: DataFrame) -> DataFrame:
    """Add calendar fields, the first three category levels and the funnel stage."""
    levels = {
        f"category_lvl{level}": category_level("category_code", level)
        for level in (1, 2, 3)
    }
    return events.select(
        "*",
        *named_columns(
            calendar_fields("event_time"),
            **levels,
            event_rank=funnel_stage("event_type"),
        ),
    )
