"""Row filtering and ordering for event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import literals
from cartcast.operators.ranking import add_row_numbers
from cartcast.operators.skew import join_lookup_table

# Named log sizes for experiments, in rows.
SIZE_PRESETS = {"200k": 200_000, "1M": 1_000_000, "10M": 10_000_000, "all": None}

# The quantile sketch used for pre-filtering has a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def first_rows(event_log: DataFrame, size: str | int) -> DataFrame:
    """Return exactly the `size` rows with the lowest `event_id`. `size` is a row count or a `SIZE_PRESETS` key.

    A quantile sketch filters out most of the log, and the remaining ids are ranked to find the exact
    cutoff. The resulting predicate is pushed down to the scan.
    """
    if isinstance(size, str) and size not in SIZE_PRESETS:
        raise ValueError(
            f"unknown size {size!r}: give a row count or one of {', '.join(SIZE_PRESETS)}"
        )
    n = SIZE_PRESETS[size] if isinstance(size, str) else size
    if n is None or n >= (total := event_log.count()):
        return event_log
    if n <= 0:
        return event_log.limit(0)
    quantile = literals.double(min(1.0, (n + 1) / total + 2 / _RANK_ACCURACY))
    (upper_bound,) = event_log.selectExpr(
        f"percentile_approx(event_id, {quantile}, {_RANK_ACCURACY})"
    ).first()
    # The sketch stores doubles, so a very large id may have been rounded down by one part in 2**52.
    upper_bound = min(upper_bound + (abs(upper_bound) >> 52), 2**63 - 1)
    ranked = add_row_numbers(
        event_log.filter(f"event_id <= {upper_bound}").select("event_id"),
        ["event_id"],
        "position",
    )
    return event_log.filter(
        f"event_id <= {ranked.filter(f'position = {n}').first().event_id}"
    )


def drop_last_rows(event_log: DataFrame, n: int) -> DataFrame:
    """Drop the `n` rows with the highest `event_id`."""
    return first_rows(event_log, event_log.count() - n)


def filter_by_keys(event_log: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` (such as a user, session or category) appears in `keys_df`, without duplicating them."""
    return join_lookup_table(
        event_log, keys_df.select(key).distinct(), key, "left_semi"
    ).select(*event_log.columns)


def number_by_time(events: DataFrame, output_col: str = "position") -> DataFrame:
    """Number rows from 1 by event time and then `event_id`. Unparseable (null) timestamps sort last."""
    return add_row_numbers(
        events, [F.asc_nulls_last("event_time"), "event_id"], output_col
    )


def number_by_journey(events: DataFrame, output_col: str = "position") -> DataFrame:
    """Number rows from 1 so that events for the same user, session and product are consecutive."""
    order = [
        "user_id",
        F.asc_nulls_last("user_session"),
        "product_id",
        "event_time",
        "event_id",
    ]
    return add_row_numbers(events, order, output_col)
