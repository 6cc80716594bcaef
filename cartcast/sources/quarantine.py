"""Quarantine rows with invalid timestamps in a separate partition of an event table.

Accepted and quarantined rows are written in a single pass and a single commit. Partition pruning lets
readers scan only the files they need.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The partition column: 'accepted' or 'quarantined'.
OUTCOME_COLUMN = "load_outcome"


def parse_with_quarantine(
    raw_events: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `parse`, which must null invalid timestamps, and quarantine those rows with raw values in `as_read`."""
    return parse(raw_events.selectExpr("*", "struct(*) AS as_read")).withColumns(
        {
            "as_read": F.expr("if(event_time IS NULL, as_read, NULL)"),
            OUTCOME_COLUMN: F.expr("if(event_time IS NULL, 'quarantined', 'accepted')"),
        }
    )


def get_accepted_rows(df: DataFrame) -> DataFrame:
    """Return the accepted rows, or all rows if there is no outcome column."""
    return (
        df.filter(f"{OUTCOME_COLUMN} = 'accepted'").drop("as_read", OUTCOME_COLUMN)
        if OUTCOME_COLUMN in df.columns
        else df
    )


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their raw values."""
    return df.filter(f"{OUTCOME_COLUMN} = 'quarantined'").select("as_read.*")
