"""SQL expressions for TIMESTAMP_NTZ values.

This module avoids `date_format`, `unix_timestamp` and `timestampdiff` because they use the session
time zone and shift timestamps that fall in a daylight-saving gap.
"""

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Matches exactly 'yyyy-MM-dd HH:mm:ss' with an optional ' UTC' suffix.
_LOG_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC)?\z"


def parse_time(text: str) -> str:
    """Parse a log timestamp, returning null for an unexpected format or an invalid date or time."""
    return f"if({text} RLIKE r'{_LOG_TIME}', try_cast(substring({text}, 1, 19) AS TIMESTAMP_NTZ), NULL)"


def elapsed(start: str, end: str, unit_seconds: int = 1) -> str:
    """Return the whole seconds from `start` to `end` divided by `unit_seconds`, as a fractional value."""
    return f"(CAST({end} - {start} AS BIGINT) / {unit_seconds})"


def epoch_seconds(ts: str) -> str:
    """Return the whole seconds since 1970-01-01 00:00:00."""
    return f"CAST({ts} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS BIGINT)"


def format_time(ts: str) -> str:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return f"substring(CAST({ts} AS STRING), 1, 19)"


def is_weekend(ts: str) -> str:
    """Return 1 for Saturday or Sunday, otherwise 0."""
    return f"int(weekday({ts}) >= 5)"


def calendar_fields(ts: str) -> dict[str, str]:
    """Return expressions for a timestamp's calendar fields, keyed by column name. Monday is weekday 0."""
    return {
        "event_date": f"date({ts})",
        "time_of_day": f"substring({format_time(ts)}, 12)",
        "day_name": (
            f"elt(weekday({ts}) + 1, 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')"
        ),
        "hour": f"hour({ts})",
        "day": f"dayofmonth({ts})",
        "dayofweek": f"weekday({ts})",
        "is_weekend": is_weekend(ts),
        "epoch_seconds": epoch_seconds(ts),
    }
