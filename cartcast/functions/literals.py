"""Python values as exact SQL literals."""

from datetime import UTC, datetime


def double(value: float) -> str:
    """A finite number as a double with every bit kept; a bare `0.1` would be a decimal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """A quoted and escaped string."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def timestamp(value: datetime) -> str:
    """A zoneless timestamp."""
    return f"TIMESTAMP_NTZ{time_text(value)}"


def time_text(value: datetime) -> str:
    """A time as the quoted text that a log holds."""
    return text(zoneless(value).isoformat(sep=" "))


def zoneless(value: datetime) -> datetime:
    """The time in UTC without a zone, as the log has it. One that has no zone is taken to be UTC."""
    return value if value.tzinfo is None else value.astimezone(UTC).replace(tzinfo=None)
