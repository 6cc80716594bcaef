"""Event log schema definitions and validation."""

from collections.abc import Iterable

# The nine event columns and their raw data types, in file order.
EVENT_COLUMN_TYPES = {
    "event_time": "string",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}
EVENT_COLUMNS = tuple(EVENT_COLUMN_TYPES)

# `event_id` is the row's position in the log and breaks ties between events in the same second.
LOG_COLUMN_TYPES = {"event_id": "bigint", **EVENT_COLUMN_TYPES}
LOG_COLUMNS = tuple(LOG_COLUMN_TYPES)

EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EVENT_COLUMN_TYPES.items()
)
LOG_SCHEMA = f"event_id bigint, {EVENT_SCHEMA}"
PARSED_EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {**EVENT_COLUMN_TYPES, "event_time": "timestamp_ntz"}.items()
)
UPLOAD_SCHEMA = (
    "upload_id bigint, received_at timestamp_ntz, file_name string, body string"
)


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` if required columns are missing, naming them and the source."""
    available = set(columns)
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )
